SELECT file_id, line_no, CASE WHEN customer_id IN ('', 'null', 'NULL') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN first_name IN ('', 'null', 'NULL') THEN NULL ELSE first_name END AS first_name, CASE WHEN last_name IN ('', 'null', 'NULL') THEN NULL ELSE last_name END AS last_name, CASE WHEN email IN ('', 'null', 'NULL') THEN NULL ELSE email END AS email, CASE WHEN phone IN ('', 'null', 'NULL') THEN NULL ELSE phone END AS phone, CASE WHEN birth_date IN ('', 'null', 'NULL') THEN NULL ELSE birth_date END AS birth_date, CASE WHEN gender IN ('', 'null', 'NULL') THEN NULL ELSE gender END AS gender, CASE WHEN city IN ('', 'null', 'NULL') THEN NULL ELSE city END AS city, CASE WHEN state IN ('', 'null', 'NULL') THEN NULL ELSE state END AS state, CASE WHEN region_id IN ('', 'null', 'NULL') THEN NULL ELSE region_id END AS region_id, CASE WHEN registration_date IN ('', 'null', 'NULL') THEN NULL ELSE registration_date END AS registration_date, CASE WHEN customer_segment IN ('', 'null', 'NULL') THEN NULL ELSE customer_segment END AS customer_segment FROM raw_customers
