"""Detect the layout of chat records from a fingerprint of their field paths, using DataFrame functions only.

Chat data comes as prompt and completion, as instruction and output, as lists of messages under various names,
or as one row per turn. Each record's nested field paths are hashed, and the hash selects the :class:`Layout`
that maps its fields to turns. Supporting a new layout only requires declaring it.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import column


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role. Its text is read from ``path``; any ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this turn reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        text = _get_string(record, self.path)
        if self.addition:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_get_string(record, self.addition), F.lit(""))
            )
        turn = _turn(F.lit(self.role), text)
        return (
            F.array_compact(F.array(F.when(text != "", turn)))
            if self.optional
            else F.array(turn)
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the list at ``within``; without ``within``, the record itself is one turn."""

    role_path: str
    text_path: str
    within: str | None = None

    def paths(self) -> dict[str, bool]:
        prefix = f"{self.within}[]." if self.within else ""
        return {prefix + self.role_path: True, prefix + self.text_path: True}

    def turns(self, record: Column) -> Column:
        messages = (
            F.try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else F.array(record)
        )
        return F.transform(
            messages,
            lambda msg: _turn(
                _get_string(msg, self.role_path), _get_string(msg, self.text_path)
            ),
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from a record's fields to an ordered list of turns."""

    name: str
    parts: Sequence[FixedRoleTurn | Messages]

    def paths(self) -> dict[str, bool]:
        return {
            path: required
            for part in self.parts
            for path, required in part.paths().items()
        }

    def required(self) -> list[str]:
        return [path for path, required in self.paths().items() if required]

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for the required paths combined with each subset of the optional paths."""
        required = self.required()
        optional = [path for path in self.paths() if path not in required]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted([*required, *subset])).encode()
                ).hexdigest()


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)

LAYOUTS = (
    Layout("turn_row", [Messages("role", "text")]),
    Layout("message_row", [Messages("role", "content")]),
    Layout("messages", [_SYSTEM_TURN, Messages("role", "content", within="messages")]),
    Layout(
        "from_value", [_SYSTEM_TURN, Messages("from", "value", within="conversations")]
    ),
    Layout("dialogue", [Messages("speaker", "utterance", within="dialogue.turns")]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", addition="input"),
            FixedRoleTurn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            FixedRoleTurn("user", "instruction", addition="context"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion"),
        ],
    ),
    Layout(
        "prompt_response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question", addition="context"),
            FixedRoleTurn("assistant", "answer"),
        ],
    ),
)

# Common aliases for the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def columns_to_record(table: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Pack the typed columns that any layout reads into a variant record. For JSON text, use ``try_parse_json``."""
    used_cols = {
        re.split(r"[.\[]", path)[0] for layout in layouts for path in layout.paths()
    }

    def to_field(name: str, dtype: str) -> Column:
        # Variants only support maps with string keys, so round-trip maps through JSON to stringify their keys.
        via_json = F.try_parse_json(
            F.to_json(column(name), {"ignoreNullFields": "false"})
        )
        return (via_json if "map<" in dtype else column(name)).alias(name)

    return F.to_variant_object(
        F.struct(
            [to_field(name, dtype) for name, dtype in table.dtypes if name in used_cols]
        )
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    role_aliases: Mapping[str, str] = ROLE_ALIASES,
) -> DataFrame:
    """Add or replace ``paths``, ``fingerprint``, ``layout`` and ``turns`` from the variant column ``record``.

    Layouts may differ from row to row, and no shuffle is needed. The fingerprint covers only paths declared by a
    layout, so metadata fields do not affect it, and a null field counts as present. If a metadata field shares its
    name with a field of another layout, the fingerprint is unknown and detection falls back to the first layout
    whose required paths are all present. A null role or text becomes an empty string, and texts are never truncated.
    A record that is null or matches no layout is kept with a null ``layout`` and null ``turns``. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if by_fingerprint.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {by_fingerprint[fingerprint]} and {layout.name} cannot be told apart"
                )

    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    record = F.col("record")
    depth = max(path.count(".") for path in known_paths) + 1
    paths = F.col("paths")
    fallbacks = [
        F.when(F.size(F.array_except(F.lit(spec.required()), paths)) == 0, spec.name)
        for spec in layouts
    ]
    turns = F.coalesce(
        *[
            F.when(
                F.col("layout") == spec.name,
                F.concat(*[part.turns(record) for part in spec.parts]),
            )
            for spec in layouts
        ]
    )

    def normalize_role(turn: Column) -> Column:
        return turn.withField(
            "role", F.coalesce(_map_lookup(role_aliases, turn["role"]), turn["role"])
        )

    return (
        records.withColumn(
            "paths",
            F.sort_array(
                F.array_intersect(F.lit(known_paths), field_paths(record, depth))
            ),
        )
        .withColumn("fingerprint", F.sha2(F.array_join(paths, "\n"), 256))
        .withColumn(
            "layout",
            F.coalesce(_map_lookup(by_fingerprint, F.col("fingerprint")), *fallbacks),
        )
        .withColumn("turns", F.transform(turns, normalize_role))
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return the distinct paths in a variant object up to ``depth`` levels, e.g. ``a``, ``a.b`` and ``list[].c``."""
    fields = record.try_cast("map<string, variant>")
    empty_array = F.array().cast("array<string>")
    if depth == 1:
        return F.coalesce(F.map_keys(fields), empty_array)

    def child_paths(name: Column, separator: str, value: Column) -> Column:
        return F.transform(
            field_paths(value, depth - 1),
            lambda path: F.concat(name, F.lit(separator), path),
        )

    def expand_field(field: Column) -> Column:
        name, value = field["key"], field["value"]
        element_paths = F.flatten(
            F.transform(
                value.try_cast("array<variant>"),
                lambda element: child_paths(name, "[].", element),
            )
        )
        return F.concat(
            F.array(name),
            child_paths(name, ".", value),
            F.coalesce(F.array_distinct(element_paths), empty_array),
        )

    return F.coalesce(
        F.flatten(F.transform(F.map_entries(fields), expand_field)), empty_array
    )


def _get_string(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain(*mapping.items()))).cast("map<string, string>"),
        key,
    )
