-- Matching key (trimmed, lower case) and tokens of 4 or more characters of every landed label.
WITH labels AS (
    SELECT DISTINCT e.label FROM (SELECT unnest(contact_channels) AS e FROM captures)
    UNION
    SELECT DISTINCT e.label FROM (SELECT unnest(sales_channels) AS e FROM captures)
),
keyed AS (
    SELECT label, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS key FROM labels
)
SELECT label, key, list_filter(regexp_split_to_array(key, '\s+'), lambda t: length(t) >= 4) AS tokens
FROM keyed
