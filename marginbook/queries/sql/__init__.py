"""Reference implementations in DuckDB SQL, used to verify the jobs' results independently.

The statements favour readability over performance. A file can reference another by name and use
the macros defined below. A variant prefix runs a statement against different inputs: for example,
``early_blocks`` is ``blocks`` with ``early_fills`` in place of ``fills``.
"""

from __future__ import annotations

import re
from importlib import resources

_LOCAL_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'

_MACROS = {
    "read_time": rf"""CASE WHEN regexp_full_match($1, ' *{_LOCAL_TIME_PATTERN}(?:Z|[+-]\d\d:[0-5]\d)? *')
        THEN TRY_CAST(regexp_extract($1, '{_LOCAL_TIME_PATTERN}') AS TIMESTAMP) - to_minutes(coalesce(
            60 * TRY_CAST(regexp_extract($1, '([+-]\d\d):\d\d *$', 1) AS INTEGER)
            + TRY_CAST(regexp_replace($1, '.*([+-])\d\d:(\d\d) *$', '\1\2') AS INTEGER), 0)) END""",
    "read_number": rf"""CASE WHEN regexp_full_match($1, ' *{_NUMBER_PATTERN} *')
        THEN TRY_CAST(trim($1) AS DECIMAL($2, $3)) END""",
    "half_even": """CAST(CASE
        WHEN abs($1 % CAST('2e-$2' AS DECIMAL(12, $2))) * 4 = CAST('2e-$2' AS DECIMAL(12, $2))
        THEN trunc($1, $2) ELSE round($1, $2) END AS DECIMAL(38, $2))""",
    "base_asset": "left($1, greatest(length($1) - 5, 0))",
    "in_utc": "make_timestamp(epoch_us($1))",
    "named": "fields[list_position(header, $1)]",
    "csv_lines": r"""list_filter(
        regexp_split_to_array(regexp_replace($1, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '')""",
    "csv_fields": rf"""CASE WHEN regexp_full_match($1, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all($1 || ',', '({_CSV_FIELD_PATTERN}),', 1), lambda field: nullif(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
        END""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")
_TABLE_REF_PATTERN = re.compile(r"\b((?:FROM|JOIN)\s+)(\w+)")
_VARIANT_PREFIXES = ("early_", "uploaded_")


def list_statement_names() -> set[str]:
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def render_statement(name: str) -> str:
    """Render a self-contained query over the input tables, with dependencies inlined as CTEs."""
    statement_names = list_statement_names()
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> str:
        prefix = (
            ""
            if table in statement_names
            else next(filter(table.startswith, _VARIANT_PREFIXES), "")
        )
        base_name = table.removeprefix(prefix)

        def resolve_table_ref(ref: re.Match[str]) -> str:
            is_statement = (
                ref[2] in statement_names or prefix + ref[2] in statement_names
            )
            return ref[1] + add_cte(prefix + ref[2] if is_statement else ref[2])

        if base_name in statement_names and table not in ctes:
            sql = (resources.files(__name__) / f"{base_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes[table] = _MACRO_CALL_PATTERN.sub(
                _expand_macro, _TABLE_REF_PATTERN.sub(resolve_table_ref, sql)
            )
        return table

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match[str]) -> str:
    arguments = [argument.strip() for argument in call[2].split(",")]
    body = re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        _MACROS[call[1]],
    )
    return f"({body})"
