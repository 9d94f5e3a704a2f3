"""Plain-Python statements of the text rules, used as brute-force models in tests."""

ASCII_SEPARATORS = " \t\n\x0b\x0c\r"
# Java's Character.isWhitespace: U+0009-U+000D, U+001C-U+001F, U+0020, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
JAVA_WHITESPACE = (
    {chr(c) for c in range(0x09, 0x0E)}
    | {chr(c) for c in range(0x1C, 0x21)}
    | {chr(c) for c in range(0x2000, 0x2007)}
    | {chr(c) for c in range(0x2008, 0x200B)}
    | {"\u1680", "\u2028", "\u2029", "\u205f", "\u3000"}
)


def is_blank(s):
    return s is None or all(ch in JAVA_WHITESPACE for ch in s)


def tokens(s):
    out, cur = [], []
    for ch in s:
        if ch in ASCII_SEPARATORS:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def kv_pairs(s):
    pairs = {}
    for t in tokens(s):
        if ":" in t:
            k, v = t.split(":", 1)
            pairs[k] = v.replace("'", "")
    return pairs


def lookup(s, key, default):
    return kv_pairs(s).get(key, default)
