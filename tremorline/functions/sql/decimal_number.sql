-- Text that is a plain decimal number, as a double.
CASE WHEN regexp_full_match(${trimmed:$1}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN try_cast(${trimmed:$1} AS DOUBLE) END
