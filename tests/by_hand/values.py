"""Reference implementations of scalar transforms that scan characters instead of reusing the library's regexes."""

import itertools
import math
import re
import string
from datetime import date, datetime, time
from decimal import Decimal

MONTHS = "january february march april may june july august september october november december".split()
ABBREVIATIONS = [
    ("res", "residences"),
    ("apt", "apartments"),
    ("apts", "apartments"),
    ("twr", "tower"),
    ("intl", "international"),
]
# (prefix, hex digit count, suffix) for each control character escape notation.
ESCAPE_NOTATIONS = [
    ("X", 4, ""),
    ("U+", 4, ""),
    ("\\u", 4, ""),
    ("\\x", 2, ""),
    *(("&#x", n, ";") for n in (2, 3, 4)),
]
CP1252_CHAR_TO_BYTE = {
    char: byte
    for byte in range(256)
    if (char := bytes([byte]).decode("cp1252", "ignore"))
}
LENIENT_CP1252_CHAR_TO_BYTE = CP1252_CHAR_TO_BYTE | {
    chr(byte): byte for byte in range(256) if byte not in CP1252_CHAR_TO_BYTE.values()
}


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def collapse_separators(text, is_separator):
    return "".join(
        " " if matched else "".join(run)
        for matched, run in itertools.groupby(text, is_separator)
    )


def expand(text):
    for abbreviation, expansion in ABBREVIATIONS:
        tokens = ["".join(run) for _, run in itertools.groupby(text, str.isalnum)]
        for i, token in enumerate(tokens):
            if token == abbreviation:
                tokens[i] = expansion
                if i + 2 < len(tokens) and tokens[i + 1] == ".":
                    tokens[i + 1] = ""
        text = "".join(tokens)
    return text


def normalize(text):
    if text is None:
        return None
    collapsed = collapse_separators(
        text.strip().replace("&", " and "), lambda char: char.isspace() or char in "-_/"
    )
    return expand(collapsed.lower()).removeprefix("the ").strip().title() or None


def is_arabic(text):
    return text is not None and any(0x600 <= ord(char) <= 0x6FF for char in text)


def is_control(code_point):
    return code_point < 0x20 or 0x7F <= code_point < 0xA0


def is_hex(text, length):
    return len(text) == length and all(char in string.hexdigits for char in text)


def remove_escaped_control_chars(text):
    chars, pos = [], 0
    while pos < len(text):
        for prefix, length, suffix in ESCAPE_NOTATIONS:
            digits = text[pos + len(prefix) : pos + len(prefix) + length]
            if (
                text.startswith(prefix + digits + suffix, pos)
                and is_hex(digits, length)
                and is_control(int(digits, 16))
            ):
                pos += len(prefix + digits + suffix)
                break
        else:
            chars.append(text[pos])
            pos += 1
    return "".join(chars)


def remove_control_chars(text):
    return " ".join(
        "".join(
            char for char in text if not is_control(ord(char)) and char != "\ufffd"
        ).split()
    )


def unquote(text, errors="replace"):
    def decode_match(match):
        return bytes.fromhex(match[0].replace("%", "")).decode("utf-8", errors)

    return re.sub("(?:%[0-9a-fA-F]{2})+", decode_match, text)


def decode_percent(text):
    return unquote(text) if text is not None and is_arabic(unquote(text)) else text


def redecode_as_utf8(text, char_to_byte=CP1252_CHAR_TO_BYTE):
    try:
        return bytes(char_to_byte[char] for char in text).decode()
    except (KeyError, UnicodeDecodeError):
        return None


def repair(text):
    if text is not None and set(text) & set("ØÙÃÂ"):
        encodable = (
            "".join(filter(CP1252_CHAR_TO_BYTE.__contains__, text))
            .replace("ø", "Ø")
            .replace("ù", "Ù")
            .replace("Ùš", "ÙŠ")
        )
        attempts = {
            "strict": redecode_as_utf8(text),
            "lossy": bytes(map(CP1252_CHAR_TO_BYTE.get, encodable)).decode(
                errors="replace"
            ),
        }
        for method, result in attempts.items():
            if is_arabic(result):
                return result, method
    return text, "none"


def decode(text):
    return text and remove_control_chars(
        repair(decode_percent(remove_escaped_control_chars(text)))[0]
    )


def tidy(text):
    return decode(normalize(text))


def ungated(text):
    if text is None:
        return None, None
    plain = patched = text = unquote(text)
    if set(text) & set("ÙØøù"):
        plain = redecode_as_utf8(text) or text
    if set(text) & set("ÙØø"):
        patched = redecode_as_utf8(text.replace("ø", "Ø")) or re.sub(
            "(?<=الت)ø", "", re.sub("ø¬", "ج", text)
        )
    return plain, patched


def unwrap(text):
    current, layers = text, 0
    while current is not None:
        try:
            decoded = unquote(current, "strict")
        except UnicodeDecodeError:
            decoded = current
        if decoded == current:
            decoded = redecode_as_utf8(current, LENIENT_CP1252_CHAR_TO_BYTE) or current
        if decoded == current:
            break
        current, layers = decoded, layers + 1
    return (current, layers) if is_arabic(current) else (text, 0)


def number(text):
    """Parse the text as an exact Decimal, or return None if it is not numeric."""
    if text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return Decimal(text.strip())
    return None


def is_whole(value):
    return value == value.to_integral_value()


def typed(text, data_type):
    """Cast a raw field to string, double or bigint, returning None if the cast fails."""
    if data_type == "string":
        return text
    value = number(text)
    if value is None or data_type == "double":
        return value if value is None else float(value)
    return int(value) if -(2**63) <= value < 2**63 and is_whole(value) else None


def flag(value):
    if isinstance(value, str):
        token = value.strip().lower()
        value = (
            1
            if token in "true t yes y on".split()
            else 0 if token in "false f no n off".split() else number(token)
        )
    return {1: True, 0: False}.get(value)


def real_date(year, month, day):
    try:
        if re.fullmatch(r"\d{4} \d\d? \d\d?", f"{year} {month} {day}", re.ASCII):
            return date(int(year), int(month), int(day))
    except ValueError:
        pass
    return None


def parse_month(name):
    return next(
        (n for n, month in enumerate(MONTHS, 1) if name.lower() in (month, month[:3])),
        0,
    )


def timestamp(text):
    if text is None:
        return None
    text, parsed_time = text.strip(), time()
    match = re.search(
        r"(?:[-_/,.\s]+|T)([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?\s*([aApP][mM])?\Z",
        text,
    )
    if match:
        hour, minute, second = (int(field or 0) for field in match.groups()[:3])
        if match[4]:
            hour = (
                hour % 12 + 12 * (match[4].lower() == "pm") if 1 <= hour <= 12 else 99
            )
        if hour > 23 or minute > 59 or second > 59:
            return None
        text = text[: match.start()]
        parsed_time = time(hour, minute, second)
    fields = collapse_separators(
        text, lambda char: char.isspace() or char in "-_/,."
    ).split(" ")
    if len(fields) == 1 and len(text) == 8:
        candidates = [(text[:4], text[4:6], text[6:])]
    elif len(fields) == 3:
        a, b, c = fields
        candidates = [
            (a, b, c),
            (c, b, a),
            (c, a, b),
            (c, parse_month(b), a),
            (c, parse_month(a), b),
        ]
    else:
        return None
    day = next(filter(None, itertools.starmap(real_date, candidates)), None)
    return day and datetime.combine(day, parsed_time)


def fitting_formats(text):
    """Return the 1-based indices of the known date formats that match the text."""
    day, *rest = text.split(" ", 1)
    time_parts = rest[0].split(":") if rest else []
    if len(time_parts) not in (0, 2, 3):
        return []
    if not all(
        re.fullmatch("[0-9]{1,2}", part) and int(part) < limit
        for part, limit in zip(time_parts, (24, 60, 60))
    ):
        return []
    date_formats = [("-", (0, 1, 2)), ("/", (2, 1, 0)), ("/", (2, 0, 1))]
    return [
        3 * format_index + {0: 1, 3: 2, 2: 3}[len(time_parts)]
        for format_index, (separator, order) in enumerate(date_formats)
        if len(fields := day.split(separator)) == 3
        and real_date(*(fields[i] for i in order))
    ]


def base_name(header):
    name = (
        collapse_separators(
            header or "", lambda char: not (char.isascii() and char.isalnum())
        )
        .strip()
        .replace(" ", "_")
    )
    return "col" if not name else "col_" + name if name[0] in string.digits else name


def column_names(headers):
    names = []
    for base in map(base_name, headers):
        candidates = itertools.chain(
            [base], (f"{base}_{n}" for n in itertools.count(1))
        )
        names.append(
            next(
                name for name in candidates if name.lower() not in map(str.lower, names)
            )
        )
    return names
