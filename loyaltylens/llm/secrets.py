"""Find credentials in texts with one automaton for all rules.

The automaton reads every text once, from its last byte to its first, and so reports
every position at which some rule matches.  From those few positions the rule's own
automaton runs forward to the end of its longest match.  Matches of a kind are taken
from the left and do not overlap; one whose value is too short is dropped, with the
text it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.automaton import Automaton, compile_patterns
from loyaltylens.llm.rows import add_columns


@dataclass(frozen=True)
class Rule:
    """A match is ``lead`` followed by ``value``; the value must have at least ``least`` characters.

    It runs on over ``rest`` where that follows.
    """

    kind: str
    lead: str
    value: str
    least: int
    rest: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", r"AKIA", r"[A-Z0-9]+", 16),
    # Shorter runs of digits are everywhere; as a run is always matched whole, its length can stand in the pattern.
    Rule("hex", r"", r"[0-9a-f]{24,}", 24),
)
#: What separates the lines of a key: line ends, also escaped ones, indents, and quote marks of mails and program code.
KEY_GAP = r"""(\\[nr]|[\x09\x0a\x0d\x20"',>#|])+"""
#: The body of a private key: all up to its last line or, if that is missing, header lines and lines of base64.
KEY_BODY = (
    r"(-{0,4}[\x00-\x2c\x2e-\xff])*-----END\x20([A-Z0-9]+\x20)*PRIVATE\x20KEY(\x20BLOCK)?-----"
    rf"|({KEY_GAP}[A-Za-z-]+:[\x20-\x5b\x5d-\x7e]*)*({KEY_GAP}[A-Za-z0-9+/=]{{16,}})+({KEY_GAP}[A-Za-z0-9+/=]+)?"
)
#: Formats that their issuers publish.
FORMAT_RULES = (
    Rule("github", r"gh[opsur]_", r"[A-Za-z0-9]+", 36),
    Rule("slack", r"xox[abprs]-", r"[A-Za-z0-9-]+", 10),
    Rule("web_token", r"eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
    Rule("private_key", r"-----BEGIN\x20", r"([A-Z0-9]+\x20)*PRIVATE\x20KEY(\x20BLOCK)?-----", 16, KEY_BODY),
)
RULES = BASE_RULES + FORMAT_RULES
SPANS = "array<struct<kind:string,start:long,end:long>>"


def _rows(automaton: Automaton) -> list[list]:
    """Transition arrays as lists that hold the next state's list per byte, and at 256 the patterns that end there."""
    rows: list[list] = [[] for _ in automaton.moves]
    for row, moves, accepted in zip(rows, automaton.moves.tolist(), automaton.accepts.tolist()):
        row += [rows[m] for m in moves]
        row.append(accepted)
    return rows


def _longest(automaton: Automaton, data: bytes, at: int) -> int:
    """End of the longest match that begins at ``at``, or -1."""
    moves, accepts, state = automaton.moves, automaton.accepts, 0
    end = at if accepts[0] else -1
    for i in range(at, len(data)):
        state = moves[state, data[i]]
        if state == automaton.dead:
            break
        if accepts[state]:
            end = i + 1
    return end


class Scanner:
    """Compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.backwards = compile_patterns([r.lead + r.value for r in rules], backwards=True, anywhere=True)
        self.matches = [compile_patterns([f"{r.lead}{r.value}({r.rest})?" if r.rest else r.lead + r.value]) for r in rules]
        self.leads = [compile_patterns([r.lead]) for r in rules]
        self.table: list[list] = []

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all matches as byte positions, by start and then rule."""
        self.table = self.table or _rows(self.backwards)
        starts: list[tuple[int, int]] = []
        state, at = self.table[0], len(data)
        for byte in reversed(data):
            at -= 1
            state = state[byte]
            if state[256]:
                starts.append((at, state[256]))
        found, past = [], [0] * len(self.rules)
        for at, kinds in reversed(starts):
            for i, rule in enumerate(self.rules):
                if kinds >> i & 1 and at >= past[i]:
                    past[i] = _longest(self.matches[i], data, at)
                    if past[i] - _longest(self.leads[i], data, at) >= rule.least:
                        found.append((at, i, past[i]))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with all spans of secrets in ``text``, in code points, end exclusive, by start and then by rule.

    Null and empty texts have none.
    """
    scanner = Scanner(rules)

    def scan(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts:
            data = (text.as_py() or "").encode()
            found = scanner.find(data)
            if found and not data.isascii():
                # Bytes that continue a character do not count.
                points = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
                found = [(int(points[a]), i, int(points[b])) for a, i, b in found]
            rows.append([{"kind": scanner.rules[i].kind, "start": a, "end": b} for a, i, b in found])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(rows, kind)]

    return add_columns(docs, f"spans {SPANS}", scan)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Rows of ``find_secrets`` without spans; each stretch of text that spans cover is replaced by ``mask``."""
    # Ends so far tell which spans open a new stretch.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def cut(state: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))
        fresh = (s["start"] >= state["end"]) | (state["end"] == 0)
        return F.struct(
            F.when(fresh, F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"]).alias("text"),
            F.greatest(state["end"], s["end"]).alias("end"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(F.col("text"), (state["end"] + 1).cast("int"), F.length("text")))

    masked = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, cut, finish))
    return found.withColumn("text", masked).drop("spans")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts per base kind, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = of(*(rule.kind for rule in BASE_RULES))
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
