-- The product ids of the catalog.
SELECT product_id AS raw_id FROM product_catalog
