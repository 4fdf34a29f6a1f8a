SELECT * FROM topic_records WHERE value IS NOT NULL AND regexp_matches(value, '[^\s\x{00a0}\x{2000}-\x{200a}\x{3000}\x{0085}\x{1680}\x{2028}\x{2029}\x{202f}\x{205f}\x{000b}]')
