WITH bought AS (
    SELECT DISTINCT sku_id, member_id FROM $reported_lines
    WHERE is_effective AND member_id IS NOT NULL AND sku_id IS NOT NULL
), traits AS (
    SELECT member_id,
        unnest(['gender', 'age_band', 'has_kid', 'kid_age_band', 'tier', 'shopper_segment']) AS trait,
        unnest([gender, age_band, has_kid, kid_age_band, tier, shopper_segment]) AS trait_value
    FROM $buyer_traits SEMI JOIN bought USING (member_id)
), overall AS (
    SELECT *, count(*) OVER (PARTITION BY trait, trait_value) / count(*) OVER (PARTITION BY trait) AS share
    FROM traits
)
SELECT sku_id, trait, trait_value, count(*) AS buyers, count(*) / min(sku_buyers) AS buyer_share,
    buyer_share / min(share) AS share_index
FROM (SELECT *, count(*) OVER (PARTITION BY sku_id) AS sku_buyers FROM bought) JOIN overall USING (member_id)
GROUP BY sku_id, trait, trait_value
