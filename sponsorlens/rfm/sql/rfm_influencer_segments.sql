SELECT partner_id AS influencer_id, * EXCLUDE (kind, partner_id)
FROM partner_segmentations
WHERE kind = 'influencer_id'
