"""Format conversations for fine-tuning using only built-in Spark functions.

A template defines a finite-state machine over roles and the delimiters around each turn. The
machine starts in ``START``. A turn whose role may follow the current state transitions to that
role's state; any other turn transitions to the absorbing ``REJECTED`` state. Every turn emits
three segments (opening, escaped text and closing), each with a loss mask flag.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.functions.text import null_to_empty
from trialsync.operators.running import (
    GroupOrder,
    last_non_null,
    running_count,
    running_min,
)

START, REJECTED = "<start>", "<rejected>"

# Label prefix for roles not defined in the template, followed by the URL-encoded role name.
_UNKNOWN = "?"


@dataclass(frozen=True)
class Role:
    """A role's label, allowed previous states, and whether it is trained on or may end a chat."""

    label: str
    follows: tuple[str, ...]
    learnt: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles and turn delimiters of a chat format.

    Every ``controls`` string in a turn's text is escaped by inserting ``escape`` after its first
    character, and literal ``escape`` characters are doubled. This prevents turn injection, even
    with a tokenizer that is unaware of escaping. With ``learn_closing``, the loss also covers the
    closing delimiter of the turns the model is trained on.
    """

    roles: Mapping[str, Role]
    opening: str = "### {label}: "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    learn_closing: bool = False

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "the escape is one character; controls are longer, and do not hold it"
            )
        closing, (_, label_suffix) = self.closing, self.around_label()
        overlap_offsets = (
            i for i in range(1, len(closing) + 1) if closing.startswith(closing[i:])
        )
        if not closing or not all(
            any(c in closing[:i] for c in self.controls) for i in overlap_offsets
        ):
            raise ValueError("the end of a text could be mistaken for the closing")
        labels = {role.label for role in self.roles.values()}
        if len(labels) < len(self.roles) or any(
            label.startswith(_UNKNOWN) or label_suffix in label for label in labels
        ):
            raise ValueError(
                "labels must differ, and the opening must show where its label ends"
            )
        if not {s for role in self.roles.values() for s in role.follows} <= {
            START,
            *self.roles,
        }:
            raise ValueError("a role follows a state that does not exist")

    @classmethod
    def declared(cls, config: Mapping[str, object]) -> "ChatTemplate":
        """Build a template from a mapping keyed by field name, such as parsed JSON."""

        def freeze_field(fields: Mapping[str, object], name: str) -> dict:
            if isinstance(fields.get(name), str):
                raise ValueError(f"{name} is a list of texts")
            return {
                key: tuple(value) if key == name else value
                for key, value in fields.items()
            }

        roles = {
            n: Role(**freeze_field(spec, "follows"))
            for n, spec in config["roles"].items()
        }
        return cls(**freeze_field(config, "controls") | {"roles": roles})

    def around_label(self) -> tuple[str, str]:
        """Split the opening delimiter into the prefix and suffix around the label."""
        prefix, _, suffix = self.opening.partition("{label}")
        return prefix, suffix

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in ``text``."""
        pattern = "|".join(map(re.escape, (self.escape, *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": Role("System", follows=(START,)),
        "user": Role("User", follows=(START, "system", "assistant")),
        "assistant": Role(
            "Assistant", follows=("user", "tool"), learnt=True, final=True
        ),
        "tool": Role("Tool", follows=("assistant", "tool")),
    }
)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run the template's state machine over rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, a 1-based ``turn_no``, the resulting ``state``,
    ``rejected_at`` (the first out-of-order turn so far, or null) and ``segments`` (structs of
    ``text`` and ``loss``). Out-of-order turns are still formatted. Long conversations are
    distributed across tasks.

    Turns are ordered by the integer ``turn``, nulls last, with ties broken by a hash of role and
    text. Null text is treated as empty, a null role is the unknown role '', and null IDs form one
    conversation. Text is never truncated, duplicate rows count as separate turns, extra columns
    are ignored, and empty input produces empty output.
    """
    role, text = (
        null_to_empty(F.col(name).cast("string")).alias(name)
        for name in ("role", "text")
    )
    sort_key = F.concat(
        F.coalesce(_integer_sort_key(F.col("turn").cast("long")), F.lit("~")),
        _integer_sort_key(F.xxhash64(role, text)),
        F.hex(F.monotonically_increasing_id()),
    )
    df = turns_df.select("conv_id", role, text, sort_key.alias("place"))
    order = GroupOrder.of(df, ["conv_id"], "place")

    # Until a turn is rejected, the state is just the previous role, so two scans replace a loop.
    role = F.col("role")
    df = order.scan(
        order.hold(df), turn_no=running_count(), before=last_non_null(role).exclusive()
    )
    allowed_states = _lookup_role_property(
        template, role, lambda spec: F.lit(list(spec.follows))
    )
    is_allowed = F.array_contains(
        allowed_states, F.coalesce("before", F.lit(START))
    ).eqNullSafe(True)
    df = order.scan(
        order.hold(df), rejected_at=running_min(F.when(~is_allowed, F.col("turn_no")))
    )

    def make_segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    unknown_label = F.concat(F.lit(_UNKNOWN), F.url_encode(role))
    label = F.coalesce(
        _lookup_role_property(template, role, lambda spec: F.lit(spec.label)),
        unknown_label,
    )
    has_loss = _lookup_role_property(
        template, role, lambda spec: F.lit(spec.learnt)
    ).eqNullSafe(True)
    prefix, suffix = map(F.lit, template.around_label())
    segments = F.array(
        make_segment(F.concat(prefix, label, suffix), F.lit(False)),
        make_segment(template.escaped(F.col("text")), has_loss),
        make_segment(F.lit(template.closing), has_loss & template.learn_closing),
    )
    state = F.when(F.isnull("rejected_at"), role).otherwise(REJECTED).alias("state")
    return df.select(
        "conv_id", "turn_no", state, "rejected_at", segments.alias("segments")
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Concatenate the turns from :func:`format_turns`, splitting long conversations into parts.

    Returns ``conv_id``, a 1-based ``part``, ``segments``, their ``formatted`` text, ``rejected_at``
    and the conversation's ``verdict`` as of that part: VALID, UNFINISHED or OUT_OF_ORDER.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    part = F.expr(f"(turn_no - 1) div {turns_per_part:d} + 1").alias("part")
    turn = F.struct("turn_no", "state", "rejected_at", "segments")
    parts = format_turns(turns_df, template).groupBy("conv_id", part)
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    last_turn = F.element_at("turns", -1)
    segments = F.flatten("turns.segments")
    verdict = (
        F.when(last_turn["state"] == REJECTED, "OUT_OF_ORDER")
        .when(
            _lookup_role_property(
                template, last_turn["state"], lambda spec: F.lit(spec.final)
            ),
            "VALID",
        )
        .otherwise("UNFINISHED")
    )
    return parts.select(
        "conv_id",
        "part",
        segments.alias("segments"),
        F.concat_ws("", segments["text"]).alias("formatted"),
        last_turn["rejected_at"].alias("rejected_at"),
        verdict.alias("verdict"),
    )


def loss_spans(segments: Column) -> Column:
    """Return the loss spans of the concatenated ``segments``, for masking by tokenizer offsets.

    Each span has a 0-based ``start`` and an exclusive ``end``, in code points. Adjacent loss
    segments are merged into one span, and empty segments are ignored.
    """

    def add_segment(acc: Column, segment: Column) -> Column:
        is_open = F.size(acc["edges"]) % 2 == 1
        with_boundary = F.array_append(acc["edges"], acc["length"])
        boundaries = F.when(segment["loss"] == is_open, acc["edges"]).otherwise(
            with_boundary
        )
        return _scan_state(acc["length"] + F.length(segment["text"]), boundaries)

    def build_spans(acc: Column) -> Column:
        def make_span(start: Column, idx: Column) -> Column:
            end = F.coalesce(F.get(acc["edges"], idx + 1), acc["length"])
            return F.struct(start.alias("start"), end.alias("end"))

        return F.filter(
            F.transform(acc["edges"], make_span), lambda _, idx: idx % 2 == 0
        )

    non_empty = F.filter(segments, lambda segment: segment["text"] != "")
    initial_state = _scan_state(F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(non_empty, initial_state, add_segment, build_spans)


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""
    prefix, suffix = template.around_label()
    pairs = ((spec.label, name) for name, spec in template.roles.items())
    label_to_role = F.create_map(*(F.lit(text) for pair in pairs for text in pair))

    def parse_turn(turn: Column) -> Column:
        label = F.substring_index(F.substr(turn, F.lit(len(prefix) + 1)), suffix, 1)
        unknown_role = F.try_url_decode(F.substr(label, F.lit(len(_UNKNOWN) + 1)))
        text = F.substr(turn, F.length(label) + len(prefix + suffix) + 1)
        role = F.coalesce(F.try_element_at(label_to_role, label), unknown_role)
        return F.struct(role.alias("role"), template.unescaped(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.closing)), ""), parse_turn
    )


def digest_conversations(
    parts_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute checksums per conversation.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the loss segments. Partial
    SHA-256 digests cannot be combined, so this step collects a whole conversation into one row.
    """
    lines = F.transform(
        parse_turns(F.col("formatted"), template),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])["text"]
    loss_text = F.concat_ws(
        "", F.transform(loss_segments, lambda text: template.unescaped(text))
    )
    part = F.struct(
        "part",
        lines.alias("lines"),
        loss_text.alias("learnt"),
        "verdict",
        "rejected_at",
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    lines = F.flatten("parts.lines")
    loss_text = F.concat_ws("", "parts.learnt")
    return conversations_df.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        *(
            F.element_at("parts", -1)[name].alias(name)
            for name in ("verdict", "rejected_at")
        ),
    )


def _lookup_role_property(
    template: ChatTemplate, role: Column, getter: Callable[[Role], Column]
) -> Column:
    """Look up a property of the role, returning null for roles not defined in the template."""
    pairs = ((F.lit(name), getter(spec)) for name, spec in template.roles.items())
    return F.try_element_at(
        F.create_map(*(col for pair in pairs for col in pair)), role
    )


def _scan_state(length: Column, boundaries: Column) -> Column:
    """Build the accumulator: the code point count so far and the loss span boundaries."""
    return F.struct(length.alias("length"), boundaries.alias("edges"))


def _integer_sort_key(value: Column) -> Column:
    """Encode a signed 64-bit integer as 16 hex digits that preserve its sort order."""
    return F.lpad(F.hex(value.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
