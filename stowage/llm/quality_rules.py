"""Quality rules as a ledger of failure bits.

Each document is measured once.  Every rule is a condition on the measurements
and owns one bit; a document's ledger row holds its measurements and the bits of
all rules it fails.  A policy is a named, versioned set of rules.  Applying one,
or asking what a rule alone removes, is then bit arithmetic on the ledger and
never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.arrow_text import SPACE, TextRun, in_rows, map_text, mix, totals

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letters long, n_capitals long"
)

#: Rules in bit order: a new rule goes to the end, and none is ever removed, so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars > 12 * n_words or word_chars < 2 * n_words",
}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(97, 123))


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass, under a version that results can be traced to."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
WEB_TEXT = Policy("web-text-1", tuple(RULES))


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated


def _measure(run: TextRun, _kept: list) -> tuple[None, list]:
    starts, ends, rows = run.words
    n_words = np.diff(rows)
    word = run.hashes(starts, ends)
    row_code = mix(np.arange(1, len(run) + 1, dtype=np.uint64))

    # Three-word windows, told apart by row; a word counts if any of its windows is repeated.
    row = in_rows(rows)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        whole = row[2:] == row[:-2]
        window = word[:-2] * np.uint64(3) + mix(word[1:-1]) * np.uint64(5) + mix(word[2:] + np.uint64(1)) * np.uint64(7)
        first = np.flatnonzero(whole)
        first = first[_repeats((window + row_code[row[:-2]])[first])]
        for k in range(3):
            covered[first + k] = True

    # Lines end at a line feed or with the text; only those with a word count.
    solid = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum(~SPACE[run.data], out=solid[1:])
    cuts = np.flatnonzero(run.data == 10)
    line_starts = np.union1d(run.bounds[:-1], cuts + 1)
    line_starts = line_starts[line_starts < len(run.data)]
    line_ends = np.append(line_starts, len(run.data))[1:]
    line_ends = line_ends - (run.data[line_ends - 1] == 10)
    full = solid[line_ends] > solid[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    lines = np.searchsorted(line_starts, run.bounds)
    line_row = in_rows(lines)
    line = run.hashes(line_starts, line_ends) + row_code[line_row]
    distinct = np.unique(line, return_index=True)[1]
    n_lines = np.diff(lines)
    n_dup_lines = n_lines - np.bincount(line_row[distinct], minlength=len(run))

    return None, [
        n_words,
        run.count(~SPACE[run.data] & ((run.data & 0xC0) != 0x80)),
        run.count(_SYMBOL[run.data]),
        n_dup_lines,
        totals(covered, rows),
        n_lines,
        run.count(_LETTER[run.data]),
        run.count(_CAPITAL[run.data]),
    ]


def ledger(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The kept columns of each row, its measurements and ``failed``, the bits of all rules it fails.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that the text holds twice
    or more.  A null text counts as empty and so fails ``few_words``.  Each row is
    judged alone: repeated rows and null ids change nothing.
    """
    bits = [F.when(F.expr(rule), F.lit(rule_bit(name))).otherwise(0) for name, rule in RULES.items()]
    failed = sum(bits[1:], bits[0]).cast("long")
    return map_text(docs, text, keep, MEASURES, _measure).withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy removes: ``failed`` rows, and ``only`` those that no other rule removes.

    The ledger is first summed by its failure bits, so that at most one row per
    combination of rules reaches the second step.  An empty ledger gives zeros.
    """
    spark = ledger_rows.sparkSession
    patterns = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = spark.createDataFrame([(r, rule_bit(r)) for r in policy.rules], "rule string, bit long")
    hit = F.coalesce(F.col("bits"), F.lit(0)).bitwiseAND(F.col("bit")) != 0
    return (
        rules.join(F.broadcast(patterns), F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only"),
        )
        .withColumn("policy", F.lit(policy.version))
    )


def keep_passing(docs: DataFrame, policy: Policy = WEB_TEXT, text: str = "text") -> DataFrame:
    """The rows that pass a policy, with all of their columns."""
    rows = ledger(docs, [F.struct("*").alias("row")], text)
    return rows.where(passes(policy)).select("row.*")
