"""Chat formatting with a template treated as a black box.

A template turns a list of (role, text) turns into one string. To learn where each turn
ended up, the formatter renders one more turn at a time and compares the output with the
one before: what was added is the turn's span. Rendering the turn once more with a probe
character for its text shows where the text stands inside the span. A template that
changes what it wrote for earlier turns is noticed, since the earlier output is then no
longer a prefix of the later one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_PROBE = "\ue000"
_CONTROL = re.compile(r"[\\\[\]<>]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PLAIN = r"((?:[^\\\[\]<>]++|\\.)*+)"
_TURN = re.compile(rf"\[INST\]{_PLAIN}\[/INST\]|<s>{_PLAIN}</s>|<<{_PLAIN}>>{_PLAIN}<</>>", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash before each character that control strings are made of."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """``[INST]user[/INST]``, ``<s>assistant</s>`` and ``<<role>>text<</>>`` for other roles."""
    shapes = {"user": "[INST]{}[/INST]", "assistant": "<s>{}</s>"}
    return "".join([shapes.get(role, "<<" + escape(role).replace("{", "{{").replace("}", "}}") + ">>{}<</>>").format(escape(text)) for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` wrote."""
    found = []
    for m in _TURN.finditer(formatted):
        user, assistant, role, text = m.groups()
        name, said = ("user", user) if user is not None else ("assistant", assistant) if assistant is not None else (unescape(role), text)
        found.append((name, unescape(said)))
    return found


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendered turns, where each text stands in it, and whether history was left alone.

    When a template rewrites history, positions found earlier no longer hold, so none are
    returned. A text that the template leaves out has an empty span.
    """
    before, spans, steady = template([]), [], True
    for k, (role, _) in enumerate(turns):
        now = template(turns[: k + 1])
        steady = steady and now.startswith(before)
        start = len(before) if steady else len(commonprefix([now, before]))
        probe = template([*turns[:k], (role, _PROBE)])
        at = probe.find(_PROBE, start)
        spans.append((at, len(now) - (len(probe) - at - 1)) if at >= 0 else (start, start))
        before = now
    return before, spans if steady else [], steady


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    learn_from: tuple[str, ...] = ("assistant",),
    part_turns: int = 512,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Each conversation as formatted text with its loss mask.

    Returns the conversation's id, ``part`` (from 0), ``n_turns``, ``formatted``, ``loss``
    (array of ``start``, ``end``: the characters to learn from, which are the texts of the
    roles in ``learn_from``) and ``steady`` (false if the template rewrites history; the
    mask is then empty). Turns are taken in order of ``turn``, null first, then role and
    text. A null role or text counts as empty and repeated rows stay repeated turns. A
    conversation of more than ``part_turns`` turns fills several rows, each rendered on its
    own, so no task holds a whole long one; rows of a conversation follow one another in
    one partition. An empty table gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finished() -> dict:
            formatted, spans, steady = locate_turns(held, template)
            loss = [{"start": a, "end": b} for (a, b), (role, _) in zip(spans, held) if role in learn_from]
            return {conv_col: conv, "part": part, "n_turns": len(held), "formatted": formatted, "loss": loss, "steady": steady}

        conv, part, held = None, 0, []
        columns = [conv_col, "part", "n_turns", "formatted", "loss", "steady"]
        for batch in batches:
            out = []
            for now, role, text in zip(batch["conv"], batch["role"], batch["text"]):
                if held and (now != conv or len(held) == part_turns):
                    out.append(finished())
                    part, held = part + 1 if now == conv else 0, []
                conv = now
                held.append((role, text))
            yield pd.DataFrame(out, columns=columns)
        if held:
            yield pd.DataFrame([finished()], columns=columns)

    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return (
        rows.repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .mapInPandas(
            run, f"`{conv_col}` long, part int, n_turns int, formatted string, loss array<struct<start: int, end: int>>, steady boolean"
        )
    )


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, one row for each.

    Takes rows as ``format_conversations`` returns them, parts in order in one partition.
    Returns ``n_turns``, ``turns_sha256`` (over role, line feed, text, line feed of every
    turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text under the loss mask)
    and ``formatted_chars``.
    """
    columns = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, row, turns_hash, loss_hash = None, None, sha256(), sha256()

        def finished() -> list:
            return [conv, row[0], turns_hash.hexdigest(), row[1], loss_hash.hexdigest(), row[2]]

        for batch in batches:
            out = []
            for now, part, text, loss in zip(batch[conv_col], batch["part"], batch["formatted"], batch["loss"]):
                if part == 0:
                    if row:
                        out.append(finished())
                    conv, row, turns_hash, loss_hash = now, [0, 0, 0], sha256(), sha256()
                for role, said in read_turns(text):
                    turns_hash.update(f"{role}\n{said}\n".encode())
                    row[0] += 1
                for span in loss:
                    learned = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(learned.encode())
                    row[1] += len(learned)
                row[2] += len(text)
            yield pd.DataFrame(out, columns=columns)
        if row:
            yield pd.DataFrame([finished()], columns=columns)

    return formatted.mapInPandas(
        run, f"`{conv_col}` long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
