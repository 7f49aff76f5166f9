"""Repair Arabic text that was percent-encoded, or whose UTF-8 bytes were decoded as Windows-1252 (mojibake).

Spark cannot encode to Windows-1252, so bytes are represented as *byte text*: a string in which each character's code
point equals the byte value. This is equivalent to Latin-1, which Spark can encode.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.logic import let
from deedbook.functions.text import SPACE

_ARABIC = r"[\u0600-\u06FF]"
_HEX = "[0-9A-Fa-f]"
_PERCENT_ESCAPE = f"%{_HEX}{_HEX}"

# Control codes 00-1F and 7F-9F, and the five escape styles used by exports: X0081, U+0081, \u0081, \x81 and &#x81;
_CONTROL_CODE = f"(?:[0189]{_HEX}|7[Ff])"
_ESCAPED_CONTROL = (
    rf"(?:X00|U\+00|\\u00|\\x){_CONTROL_CODE}|&#x0{{0,2}}{_CONTROL_CODE};"
)
_CONTROL_OR_REPLACEMENT = r"[\x00-\x1F\x7F-\x9F\uFFFD]"

# Arabic, and printable ASCII other than escape prefixes. Java matches listed characters by table lookup, which is
# faster than ranges.
_SAFE_ASCII = re.escape(
    string.ascii_letters
    + string.digits
    + " "
    + re.sub(r"[\\&%]", "", string.punctuation)
)
_CLEAN_TEXT = rf"^(?>[{_SAFE_ASCII}]*)(?>[{_ARABIC}{_SAFE_ASCII}]*)\z"

# UTF-8 lead bytes of Arabic and accented Latin letters, as they appear when decoded as Windows-1252.
_MOJIBAKE_LEAD = "[ØÙÃÂ]"

# Maps the Windows-1252 characters at 80-9F to their bytes. Five bytes in that range are unassigned.
_CP1252_TO_LATIN1 = {
    char: chr(byte)
    for byte in range(0x80, 0xA0)
    if (char := bytes([byte]).decode("cp1252", "ignore"))
}
_UNASSIGNED = r"\x81\x8D\x8F\x90\x9D"
_ENCODABLE = r"\x00-\x7F\xA0-\xFF" + "".join(_CP1252_TO_LATIN1)


def has_arabic(text: Column) -> Column:
    """Return true if any character is in the Arabic Unicode block, U+0600-06FF."""
    return text.rlike(_ARABIC)


def strip_control_escapes(text: Column) -> Column:
    """Remove escape sequences for control characters. Other escapes, such as ``X0041``, are preserved."""
    return F.regexp_replace(text, _ESCAPED_CONTROL, "")


def strip_control_chars(text: Column) -> Column:
    """Remove control characters and U+FFFD, then collapse whitespace and trim.

    Tabs and line breaks are removed rather than replaced with spaces.
    """
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(text, _CONTROL_OR_REPLACEMENT, ""), f"{SPACE}+", " "
        )
    )


def unquote(text: Column) -> Column:
    """Decode percent escapes once, as UTF-8. Invalid bytes become U+FFFD; ``+`` and a bare ``%`` are preserved."""
    escaped = F.replace(
        F.regexp_replace(text, f"%(?!{_HEX}{_HEX})", "%25"), F.lit("+"), F.lit("%2B")
    )
    # Java emits one U+FFFD for an entire encoded surrogate, whereas Unicode specifies one per byte.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def decode_percent(text: Column) -> Column:
    """Decode percent escapes if the result contains Arabic; otherwise return the text unchanged."""
    return let(
        text,
        lambda value: F.coalesce(
            F.when(value.rlike(_PERCENT_ESCAPE), _null_unless_arabic(unquote(value))),
            value,
        ),
    )


def mojibake_repair(text: Column) -> Column:
    """Return a struct of the ``repaired`` text and the ``method`` that recovered Arabic from it.

    ``strict`` re-decodes the unmodified bytes as UTF-8. ``lossy`` first drops unencodable characters, including valid
    Arabic, and reverses the byte changes caused by lowercasing. ``none`` leaves the text unchanged.
    """

    def decode_lossy(value: Column) -> Column:
        byte_text = _to_byte_text(F.regexp_replace(value, f"[^{_ENCODABLE}]", ""))
        case_restored = F.replace(
            F.translate(byte_text, "\xf8\xf9", "\xd8\xd9"),
            F.lit("\xd9\x9a"),
            F.lit("\xd9\x8a"),
        )
        return F.make_valid_utf8(_as_utf8(case_restored))

    def make_result(repaired: Column, method: str) -> Column:
        return F.struct(repaired.alias("repaired"), F.lit(method).alias("method"))

    def accept_if_arabic(candidate: Column, method: str) -> Column:
        return let(
            candidate,
            lambda decoded: F.when(has_arabic(decoded), make_result(decoded, method)),
        )

    def repair(value: Column) -> Column:
        result = F.coalesce(
            accept_if_arabic(_redecode_as_utf8(value), "strict"),
            accept_if_arabic(decode_lossy(value), "lossy"),
        )
        return F.coalesce(
            F.when(value.rlike(_MOJIBAKE_LEAD), result), make_result(value, "none")
        )

    return let(text, repair)


def repair_mojibake(text: Column) -> Column:
    """Recover Arabic that was incorrectly decoded as Windows-1252; see :func:`mojibake_repair`."""
    return mojibake_repair(text)["repaired"]


def decode_text(text: Column) -> Column:
    """Strip control escapes, decode percent escapes, repair mojibake, then clean control characters and whitespace."""

    def repair(value: Column) -> Column:
        is_clean = (
            value.rlike(_CLEAN_TEXT)
            & ~value.contains("X00")
            & ~value.contains("U+00")
            & ~value.contains("  ")
        )
        repaired = strip_control_chars(
            repair_mojibake(decode_percent(strip_control_escapes(value)))
        )
        return (
            F.when(value.isNull(), None)
            .when(is_clean, F.trim(value))
            .otherwise(repaired)
        )

    return let(text, repair)


def decode_ungated(text: Column, patch: bool = False) -> Column:
    """Decode percent escapes and repair mojibake whether or not the result is Arabic.

    With ``patch``, a lowercased lead byte (``ø``) is restored first. If the text still cannot be decoded, the two
    most common corrupted fragments are replaced directly.
    """

    def redecode(value: Column) -> Column:
        return F.coalesce(
            F.when(value.rlike("[ÙØøù]"), _redecode_as_utf8(value)), value
        )

    def redecode_with_patch(value: Column) -> Column:
        fallback = F.replace(
            F.replace(value, F.lit("ø¬"), F.lit("ج")), F.lit("التø"), F.lit("الت")
        )
        return F.when(
            value.rlike("[ÙØø]"),
            F.coalesce(_redecode_as_utf8(F.translate(value, "ø", "Ø")), fallback),
        ).otherwise(value)

    return let(unquote(text), redecode_with_patch if patch else redecode)


def unwrap_encodings(text: Column) -> Column:
    """Decode nested encodings, returning a struct of the Arabic text (``unwrapped``) and the number of ``layers``.

    Only layers that decode losslessly are removed. If the result has no Arabic, the input is returned with 0 layers.
    """

    def make_state(value: Column, layers: Column, done: bool) -> Column:
        return F.struct(
            value.alias("unwrapped"), layers.alias("layers"), F.lit(done).alias("done")
        )

    def decode_step(acc: Column, _: Column) -> Column:
        def update_state(decoded: Column) -> Column:
            done_state = make_state(acc["unwrapped"], acc["layers"], True)
            return F.when(decoded.isNull(), done_state).otherwise(
                make_state(decoded, acc["layers"] + 1, False)
            )

        return F.when(acc["done"], acc).otherwise(
            let(_decode_one_layer(acc["unwrapped"]), update_state)
        )

    def decode_batch(acc: Column, exponent: Column) -> Column:
        steps = F.sequence(F.lit(1), F.pow(2, exponent).cast("int"))
        return F.when(acc["done"], acc).otherwise(F.aggregate(steps, acc, decode_step))

    def decode_all_layers(value: Column) -> Column:
        # Decoding a layer shortens the text, so its length bounds the layer count. ``aggregate`` cannot exit early and
        # copies the text at every step, so steps run in batches of 1, 2, 4, ...
        initial_state = make_state(value, F.lit(0), False)
        exponents = F.sequence(
            F.lit(0), F.length(F.bin(F.coalesce(F.length(value), F.lit(0))))
        )
        final_state = F.aggregate(exponents, initial_state, decode_batch)
        return let(
            final_state,
            lambda state: F.when(has_arabic(state["unwrapped"]), state).otherwise(
                initial_state
            ),
        )

    return let(let(text, decode_all_layers), lambda state: state.dropFields("done"))


def _decode_one_layer(text: Column) -> Column:
    """Losslessly decode one layer of percent-encoding or mojibake, returning null if there is no such layer."""
    # Mask existing U+FFFD characters so that any produced by decoding indicate an invalid escape sequence.
    masked = F.regexp_replace(text, r"(?i)\uFFFD|%EF%BF%BD", " ")
    percent_decoded = F.when(
        text.rlike(_PERCENT_ESCAPE) & ~unquote(masked).contains("\ufffd"), unquote(text)
    )
    redecoded = F.when(
        text.rlike(r"[^\x00-\x7F]"), _redecode_as_utf8(text, _ENCODABLE + _UNASSIGNED)
    )
    return F.coalesce(percent_decoded, redecoded)


def _null_unless_arabic(text: Column) -> Column:
    return let(text, lambda value: F.when(has_arabic(value), value))


def _to_byte_text(text: Column) -> Column:
    return F.translate(
        text, "".join(_CP1252_TO_LATIN1), "".join(_CP1252_TO_LATIN1.values())
    )


def _as_utf8(byte_text: Column) -> Column:
    """Reinterpret byte text as a UTF-8 string without validating it."""
    return F.encode(byte_text, "ISO-8859-1").cast("string")


def _redecode_as_utf8(text: Column, encodable: str = _ENCODABLE) -> Column:
    """Encode as Windows-1252 and decode as UTF-8, returning null for unencodable characters or invalid UTF-8."""
    return F.when(
        ~text.rlike(f"[^{encodable}]"),
        F.try_validate_utf8(_as_utf8(_to_byte_text(text))),
    )
