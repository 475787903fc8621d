WITH scores (ranking, entity_id, score) AS (
    SELECT 'engagement_per_follower', influencer_id, engagement_per_follower
    FROM influencer_efficiency
    UNION ALL
    SELECT 'cost_effectiveness_score', campaign_id, cost_effectiveness_score
    FROM campaign_engagement_scores
)
SELECT *, rank() OVER (PARTITION BY ranking ORDER BY score DESC NULLS LAST) AS rank FROM scores
