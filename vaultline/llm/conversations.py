"""Repair of conversations whose roles don't follow one another as they should.

A conversation may open with a system message and then alternates between user
and assistant, ending with an answer.  Messages that break this are parsed by a
generalised LR parser with error repair: its graph-structured stack follows all
ways to keep, delete, re-role or insert messages at once, and of those that lead
to the same stack top only the cheapest stays.

Long conversations are parsed in segments by different tasks.  A segment's parse
starts from every possible stack top, so the segments only have to be joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.tables import stored

# A segment has at most 2**SEGMENT_BITS different messages.
SEGMENT_BITS = 10
WHITE_SPACE = " \t\n\x0b\f\r"

# The grammar, left-recursive, so each role read can be reduced with the one symbol
# that the stack holds by then:
#   opening -> system
#   question -> user | opening user | answer user
#   answer -> question assistant
# A conversation is complete when it is empty or reduced to an answer.
START, OPENING, QUESTION, ANSWER = "", "s", "u", "a"
REDUCED = {
    (START, "s"): OPENING,
    (START, "u"): QUESTION,
    (OPENING, "u"): QUESTION,
    (ANSWER, "u"): QUESTION,
    (QUESTION, "a"): ANSWER,
}
COMPLETE = (START, ANSWER)
# What a message that gets a new role, or a new message, has to be after a top.
NEXT = {START: "user", OPENING: "user", ANSWER: "user", QUESTION: "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The cheapest (cost, edits) by stack top.  Edits are the initials of Keep, Rerole,
# Delete and Insert in order; equal costs are told apart by them.
Stack = dict[str, tuple[int, str]]


def _merge(tops: Stack, top: str, cost: int, edits: str) -> bool:
    if top in tops and tops[top] <= (cost, edits):
        return False
    tops[top] = (cost, edits)
    return True


def _with_inserts(tops: Stack) -> Stack:
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, edits = tops[top]
        after = REDUCED[top, NEXT[top][0]]
        if _merge(tops, after, cost + INSERT, edits + "I"):
            waiting.append(after)
    return tops


def parse(messages: list[dict], start: str) -> Stack:
    """Parse messages from one stack top on.

    A message has the ``initial`` of its role, its ``fault`` and the number of
    ``copies``; all but the first copy have to go, and blank or duplicate ones
    altogether.
    """
    tops = _with_inserts({start: (0, "")})
    for message in messages:
        fault, after = message["fault"], {}
        bad = fault in ("blank", "duplicate")
        copies = message["copies"] - (not bad)
        extra, gone = DELETE * copies, "D" * copies
        kept = extra + TRUNCATED * (fault == "truncated")
        for top, (cost, edits) in tops.items():
            if bad:
                _merge(after, top, cost + extra, edits + gone)
                continue
            _merge(after, top, cost + extra + DELETE, edits + "D" + gone)
            _merge(after, REDUCED[top, NEXT[top][0]], cost + kept + REROLE, edits + "R" + gone)
            if (top, message["initial"]) in REDUCED:
                _merge(after, REDUCED[top, message["initial"]], cost + kept, edits + "K" + gone)
        tops = _with_inserts(after)
    return tops


def edited(messages: list[dict], start: str, edits: str) -> Iterator[dict]:
    """The messages that the edits leave: ``place``, ``step`` (0 for an old message,
    otherwise the order of new ones beside it) and ``role`` (NULL if unchanged)."""
    places = [m["place"] for m in messages for _ in range(m["copies"])]
    initials = [m["initial"] for m in messages for _ in range(m["copies"])]
    top, at, step = start, 0, -len(edits)
    for edit in edits:
        if edit == "I":
            step += 1
            yield {"place": places[max(at - 1, 0)], "step": step, "role": NEXT[top]}
            top = REDUCED[top, NEXT[top][0]]
            continue
        if edit != "D":
            role = NEXT[top] if edit == "R" else None
            yield {"place": places[at], "step": 0, "role": role}
            top = REDUCED[top, role[0] if role else initials[at]]
        at, step = at + 1, 0


def _illegal(initials: list[tuple[str, int]]) -> int:
    """Neighbouring messages whose roles can't follow each other."""
    repeats = sum(copies - 1 for _, copies in initials)
    pairs = zip(initials, initials[1:], strict=False)
    return repeats + sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairs)


_MESSAGES = "array<struct<place:bigint,initial:string,fault:string,copies:bigint>>"
_PATHS = pa.list_(pa.struct([("start", pa.string()), ("top", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
_EDITED = pa.list_(pa.struct([("place", pa.int64()), ("step", pa.int64()), ("role", pa.string())]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All cheapest ways through each segment, from every top unless it is the
    first of its conversation."""
    for batch in batches:
        paths, illegal = [], []
        for messages, first in zip(batch.column("messages").to_pylist(), batch.column("first").to_pylist(), strict=True):
            starts = (START,) if first else NEXT
            paths.append(
                [{"start": s, "top": t, "cost": c, "edits": e} for s in starts for t, (c, e) in parse(messages, s).items()]
            )
            illegal.append(_illegal([(m["initial"], m["copies"]) for m in messages]))
        yield pa.record_batch(
            [*(batch.column(c) for c in ("conv_id", "segment", "opens", "closes")), pa.array(illegal, pa.int64()), pa.array(paths, _PATHS)],
            ["conv_id", "segment", "opens", "closes", "illegal", "paths"],
        )


def join_segments(segments: list[dict]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all segments in order: its cost, and where each
    segment starts and how it is edited."""
    tops, routes = {START: (0, "")}, []
    for segment in segments:
        after: Stack = {}
        came: dict[str, tuple[str, str]] = {}
        for path in segment["paths"]:
            if path["start"] in tops:
                cost, edits = tops[path["start"]]
                if _merge(after, path["top"], cost + path["cost"], edits + path["edits"]):
                    came[path["top"]] = (path["start"], path["edits"])
        tops = after
        routes.append(came)
    top = min((t for t in COMPLETE if t in tops), key=tops.get)
    cost, chosen = tops[top][0], []
    for came in reversed(routes):
        chosen.append(came[top])
        top = came[top][0]
    return cost, chosen[::-1]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, segments in zip(batch.column("conv_id"), batch.column("segments"), strict=True):
            ordered = segments.as_py()
            cost, chosen = join_segments(ordered)
            illegal = sum(s["illegal"] for s in ordered)
            illegal += sum(_illegal([(a["closes"], 1), (b["opens"], 1)]) for a, b in zip(ordered, ordered[1:], strict=False))
            rows = len(ordered)
            yield pa.record_batch(
                [
                    pa.array([conv_id.as_py()] * rows, conv_id.type),
                    pa.array([s["segment"] for s in ordered], pa.int64()),
                    pa.array([c for c, _ in chosen], pa.string()),
                    pa.array([e for _, e in chosen], pa.string()),
                    # Costs of a whole conversation, on its first segment only.
                    pa.array([cost] + [0] * (rows - 1), pa.int64()),
                    pa.array([illegal] + [0] * (rows - 1), pa.int64()),
                ],
                ["conv_id", "segment", "start", "edits", "cost", "illegal"],
            )


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("messages", "start", "edits"))
        left = [list(edited(*row)) for row in zip(*columns, strict=True)]
        yield pa.record_batch([batch.column("conv_id"), pa.array(left, _EDITED)], ["conv_id", "left"])


def find_faults(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every different message with its ``place`` in the order of all
    conversations, the number of its ``copies`` and its first ``fault``: ``blank``,
    ``duplicate`` (same role and text as an earlier one), ``truncated`` (no full
    stop, exclamation or question mark at its end), or an empty text; and apart
    from that the role and text at each place.

    Messages are ordered by ``turn``, NULL first, then by role and text.
    """
    key = ["conv_id", "turn", "role", "text"]
    filled = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    messages = filled.groupBy(*key).agg(F.count("*").alias("copies"))
    ordered = messages.repartitionByRange(*key).sortWithinPartitions(*key)
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    placed = stored(
        ordered.select(
            *key,
            "copies",
            F.monotonically_increasing_id().alias("place"),
            F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("digest"),
            F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("own"),
        ),
        "conversation-messages",
    )
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("first"))
    later = (F.col("place") > F.col("first")) & (F.col("own") != "blank")
    light = placed.drop("text").join(firsts, ["conv_id", "digest"])
    faults = light.select(
        "conv_id", "turn", "role", "copies", "place", F.when(later, "duplicate").otherwise(F.col("own")).alias("fault")
    )
    return stored(faults, "conversation-faults"), placed.select("place", "role", "text")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make every conversation follow the grammar with the cheapest edits.

    Takes ``conv_id, turn, role`` and ``text``; other columns are ignored.  Roles
    count by their first letter.  NULL roles and texts are empty, and messages
    without a conversation are left out.  A new role costs 2, a deletion 3, an
    inserted empty message 2, and a truncated message that stays 1; blank and
    duplicate ones must go.

    Returns a report and the repaired messages.  The report has one row per
    conversation: ``conv_id, gaps`` (turns missing between the first and the last),
    the number of ``blank, duplicate`` and ``truncated`` messages, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit``, the
    edits' initials.  The messages have ``conv_id, place, step, role`` and ``text``,
    in the order of ``place`` and ``step``.
    """
    faults, texts = find_faults(conversations)
    message = F.struct("place", F.left("role", F.lit(1)).alias("initial"), "fault", "copies")
    segments = faults.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.array_sort(F.collect_list(message)).cast(_MESSAGES).alias("messages")
    )
    first = F.min("segment").over(Window.partitionBy("conv_id")) == F.col("segment")
    ends = [F.element_at("messages", at)["initial"].alias(name) for at, name in ((1, "opens"), (-1, "closes"))]
    segments = stored(segments.select("*", first.alias("first"), *ends), "conversation-segments")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    parsed = segments.mapInArrow(
        _parsed,
        f"conv_id {kind}, segment bigint, opens string, closes string, illegal bigint, "
        "paths array<struct<start:string,top:string,cost:bigint,edits:string>>",
    )
    whole = parsed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "opens", "closes", "illegal", "paths"))).alias("segments")
    )
    chosen = stored(
        whole.mapInArrow(_joined, f"conv_id {kind}, segment bigint, start string, edits string, cost bigint, illegal bigint"),
        "conversation-edits",
    )
    audits = chosen.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "edits"))), lambda s: s["edits"]), "").alias("audit"),
    )

    def number(fault: str):
        whole_row = F.when(F.col("fault") == fault, F.col("copies")).otherwise(0)
        copies = F.when(F.col("fault").isin("", "truncated"), F.col("copies") - 1).otherwise(0)
        once = F.when(F.col("fault") == fault, 1).otherwise(0)
        return F.sum({"blank": whole_row, "duplicate": whole_row + copies, "truncated": once}[fault]).alias(fault)

    turns = faults.groupBy("conv_id", "turn").agg(*map(number, ("blank", "duplicate", "truncated")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    counts = turns.groupBy("conv_id").agg(gaps, *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    left = segments.join(chosen, ["conv_id", "segment"]).select("conv_id", "messages", "start", "edits")
    places = left.mapInArrow(_applied, f"conv_id {kind}, left array<struct<place:bigint,step:bigint,role:string>>")
    kept = places.select("conv_id", F.inline("left")).withColumnRenamed("role", "new_role")
    repaired = kept.join(texts, "place").select(
        "conv_id",
        "place",
        "step",
        F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("step") == 0, F.col("text")).otherwise("").alias("text"),
    )
    return counts.join(audits, "conv_id"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each conversation, written as one line
    ``role:text`` per message.  Texts are hashed as they come by, so a long
    conversation needs no more memory than a short one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield rows(done)
        if digest is not None:
            yield rows([(current, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        ids, sums = zip(*done, strict=True) if done else ((), ())
        return pa.record_batch([pa.array(ids, id_type), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(hashed, f"conv_id {kind.simpleString()}, repaired_sha256 string")
