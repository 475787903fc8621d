SELECT partner_id AS brand_id, * EXCLUDE (kind, partner_id)
FROM partner_segmentations
WHERE kind = 'brand_id'
