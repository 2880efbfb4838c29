-- Text trimmed and in upper case.
upper(${trimmed:$1})
