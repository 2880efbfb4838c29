-- Each word with a capital first letter; white space and punctuation end a word.
array_to_string(list_transform(
    regexp_extract_all($1, '(?s)[^\pZ\t-\r\x85\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+|.'),
    lambda word: upper(word[1]) || lower(word[2:])), '')
