"""Plain-Python statement of the record rules, used as the expected answer."""

WHITESPACE = " \t\n\x0b\f\r"


def verdict(value, width=20):
    """(reason or None, fields of the first record or None) for a raw message."""
    if value is None:
        return "null_value", None
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if s.strip(WHITESPACE) == "":
        return "empty", None
    records = [[]]
    i, n = 0, len(s)
    break_then_text = False
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "unclosed_quote", None
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(s[j])
                j += 1
            if j < n and s[j] not in ",\r\n":
                return "unclosed_quote", None
            records[-1].append("".join(buf))
            i = j
        else:
            j = i
            while j < n and s[j] not in ",\r\n":
                j += 1
            records[-1].append(s[i:j])
            i = j
        if i >= n:
            break
        if s[i] == ",":
            i += 1
            continue
        # an unquoted line break
        k = i
        while k < n and s[k] in "\r\n":
            k += 1
        if k < n:
            break_then_text = True
        records.append([])
        i += 1
    if break_then_text:
        return "multiple_records", None
    first = records[0]
    if len(first) != width:
        return "wrong_width", None
    return None, [f if f != "" else None for f in first]


def encode(fields):
    """Minimally quoted record of text fields (None written empty), stripped."""
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif any(ch in f for ch in ',"\r\n'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out).strip(WHITESPACE)
