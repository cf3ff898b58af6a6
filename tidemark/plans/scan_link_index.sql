-- Data-file URLs of HTML listings: anchor hrefs containing .nc and ending in nc.
WITH h AS (
    SELECT doc_id, stream_id, catalog_url,
           unnest(regexp_extract_all(body, '<[aA]\s[^>]*?href\s*=\s*["'']([^"'']*)["'']', 1)) AS href
    FROM catalog_documents WHERE content_type = 'text/html'
)
SELECT doc_id, stream_id, catalog_url || '/' || href AS url FROM h WHERE contains(href, '.nc') AND ends_with(href, 'nc')
