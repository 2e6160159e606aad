-- Active stores with a stored secret (an empty secret counts as stored).
SELECT store_id, store_name, base_url FROM stores WHERE active AND secret IS NOT NULL
