-- First matching network rule per span: NWKHMO11, NWKPPO12, then HMOSTD01 / PPOSTD02 on NW plans.
SELECT row_id,
       CASE WHEN upper(trim(product_id)) = 'NWKHMO11' THEN 'NWHMO'
            WHEN upper(trim(product_id)) = 'NWKPPO12' THEN 'NWPPO'
            WHEN upper(trim(product_id)) = 'HMOSTD01' AND starts_with(upper(trim(plan_id)), 'NW') THEN 'NWHMO_GRP'
            WHEN upper(trim(product_id)) = 'PPOSTD02' AND starts_with(upper(trim(plan_id)), 'NW') THEN 'NWPPO_GRP'
       END AS network
FROM coverage_spans
