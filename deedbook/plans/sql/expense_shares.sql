-- The standard expenses as shares of a commission.
SELECT place, category_name, 0.08 * weight AS share
FROM (VALUES (1, 'Marketing & Ads', 0.60), (2, 'Staging & Interior', 0.25), (3, 'Legal & Administrative', 0.15))
     AS weights (place, category_name, weight)
