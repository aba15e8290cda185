"""String formatting helpers."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode or Python treats as whitespace; the highest is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def compact_json(value: Column | str) -> Column:
    """Serialize the value as compact JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute each ``{name}`` placeholder. Values are inserted verbatim and never expanded recursively."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"the template asks for {{{name}}}, but only has {sorted(values)}"
                )
            parts.append(values[name])
    return F.concat(*parts)
