SELECT
    coalesce(earlier.segment, 'New') AS from_segment,
    present.segment AS to_segment,
    count(*) AS campaigns,
    sum(present.monetary)::DECIMAL(22, 2) AS monetary
FROM rfm_campaign_segments AS present
LEFT JOIN (FROM campaign_segmentations WHERE moment = 'earlier') AS earlier USING (campaign_id)
GROUP BY ALL
