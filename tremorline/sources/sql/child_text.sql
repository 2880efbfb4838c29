-- The trimmed text of the named child of the alert in the column item, or null if it is blank.
nullif(list_transform(
    list_transform(
        [regexp_extract(item, '(?s)<$1(?: [^>]*[^/])?>(.*?)</$1>', 1)],
        lambda written: if(
            contains(written, '<![CDATA['),
            regexp_replace(written, '<!\[CDATA\[|\]\]>', '', 'g'),
            replace(replace(replace(replace(written, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'))),
    lambda plain: ${trimmed:plain})[1], '')
