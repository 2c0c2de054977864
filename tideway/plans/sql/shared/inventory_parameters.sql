-- uses: readable_inventories
SELECT station_id, pos, attributes['name'] AS label, attributes['first'] AS first_text, attributes['last'] AS last_text
FROM (
    SELECT *, map(
        regexp_extract_all(element, '(\w+)="([^"]*)"', 1),
        [replace(replace(replace(replace(replace(escaped,
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
         FOR escaped IN regexp_extract_all(element, '(\w+)="([^"]*)"', 2)]) AS attributes
    FROM (
        SELECT station_id, unnest(range(len(elements)))::INT AS pos, unnest(elements) AS element
        FROM (SELECT *, regexp_extract_all(body, '<parameter(\s+\w+="[^"]*")*') AS elements FROM readable_inventories)
    )
)
