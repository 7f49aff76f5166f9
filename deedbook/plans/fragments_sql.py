"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from deedbook.entities import DOUBLE, STRING, Entity

SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"

CURRENT_LEAD_PER_KEY = """(
    SELECT * FROM leads_history WHERE is_current QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY id DESC) = 1
)"""

VERSION_ORDER = "PARTITION BY src_id ORDER BY version_id, id"


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nullif_nan(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    Compares as text, because DuckDB optimizes ``isnan`` away using Parquet statistics, which exclude NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def number(expr: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trimmed(expr)}, '{decimal_pattern}') THEN try_cast({trimmed(expr)} AS DOUBLE) END"


def flag(expr: str) -> str:
    as_text = f"lower({trimmed(f'{expr}::VARCHAR')})"
    as_number = number(f"{expr}::VARCHAR")
    return f"""CASE WHEN {as_text} IN ('true', 't', 'yes', 'y', 'on') OR {as_number} = 1 THEN true
                    WHEN {as_text} IN ('false', 'f', 'no', 'n', 'off') OR {as_number} = 0 THEN false END"""


def whole_days(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


def raw_comparison_columns(entity: Entity) -> str:
    """Return the source column expressions used to detect exact duplicates."""
    return ", ".join(
        [
            "id",
            *(
                nullif_nan(name) if dtype == DOUBLE else name
                for name, dtype in entity.attributes.items()
            ),
        ]
    )


def stored_comparison_columns(entity: Entity) -> list[str]:
    """Return the attribute expressions used to detect changes between versions."""
    return [
        (
            nullif_nan(name)
            if dtype == DOUBLE
            else f"nullif({name}, '')" if dtype == STRING else name
        )
        for name, dtype in entity.cleaned_attributes.items()
    ]
