-- The successful alert responses that are a complete feed. A pattern stands in for an XML parser here.
SELECT * FROM api_responses
WHERE source = 'GDACS' AND status = 200 AND regexp_full_match(payload, '(?s)(<\?xml[^>]*>)?\s*<rss[ >].*</rss>\s*')
