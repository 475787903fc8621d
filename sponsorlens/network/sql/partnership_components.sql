WITH RECURSIVE links AS (
    SELECT DISTINCT brand_id, influencer_id
    FROM clean_campaigns
    SEMI JOIN brands USING (brand_id)
    SEMI JOIN influencers USING (influencer_id)
),
-- Each brand takes over the smallest label among the brands it shares an influencer with.
labels (brand_id, component_id) USING KEY (brand_id) AS (
    SELECT DISTINCT brand_id, brand_id FROM links
    UNION ALL
    SELECT links.brand_id, min(offered.component_id)
    FROM (
        SELECT influencer_id, min(component_id) AS component_id
        FROM labels JOIN links USING (brand_id)
        GROUP BY ALL
    ) AS offered
    JOIN links USING (influencer_id)
    JOIN recurring.labels AS held ON held.brand_id = links.brand_id
    WHERE offered.component_id < held.component_id
    GROUP BY ALL
),
members (member_type, member_id, component_id) AS (
    SELECT 'brand', brand_id, component_id FROM labels
    UNION
    SELECT 'influencer', influencer_id, component_id FROM labels JOIN links USING (brand_id)
)
SELECT
    *,
    count(*) FILTER (member_type = 'brand') OVER whole AS component_brands,
    count(*) FILTER (member_type = 'influencer') OVER whole AS component_influencers
FROM members
WINDOW whole AS (PARTITION BY component_id)
