"""Bloom filters over integer keys, and Bloom-pruned equi-joins.

A filter is one slot array whose length is the largest prime of its preset.
A key sets slot ``key mod p`` for every prime ``p`` (non-negative remainder,
so negative keys work), all primes sharing the array.  A probe passes when
all of its slots are set: false positives happen, false negatives never.

Distributed build: every row contributes its slots, packed as bits of 64-bit
words and OR-ed together by a grouped ``bit_or``; partial aggregation on the
map side leaves at most ``ceil(max_prime / 64)`` words per task, so the
build never concentrates data.  The word table is bounded by the preset,
not the data (1.8 MB for the largest preset), which is what makes it safe to
broadcast: the probe is one broadcast hash join per prime on the word index
followed by a bit test, all inside the scan's stage, with no shuffle of the
probed side.

:class:`BlockedBloom` is for filters of any size and keys of any type: all bits of a
key lie in one block of up to eight words, so a probe is a single join on the block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwright.functions.predicates import score_condition, student_condition
from joinwright.session import ensure_checkpoint_dir

# Bloom presets: name -> primes.  Each prime is one hash function ``key mod p``
# and the slot array is as long as the largest prime.  v1 filters the roster
# by score keys only; v2-v4 filter both sides by all keys of the other side;
# v6-v7 build each filter from rows that meet their own side's condition.
PRESETS: dict[str, tuple[int, ...]] = {
    "v1": (443, 1373, 1453, 1789),
    "v2": (443, 1373, 1453, 1789),
    "v3": (4787, 7919),
    "v4": (77783, 104729),
    "v6": (4787, 7919),
    "v7": (7561009, 3123823, 2414417, 1299811, 1174319, 1087241, 954067, 915527,
           778993, 697019, 670763, 506281, 579757),
}

# How each preset is built: which sides are probed and whether the filters
# hold only keys of rows meeting their own side's condition.
PRESET_MODES: dict[str, tuple[str, bool]] = {
    "v1": ("one_sided", False),
    "v2": ("two_sided", False),
    "v3": ("two_sided", False),
    "v4": ("two_sided", False),
    "v6": ("two_sided", True),
    "v7": ("two_sided", True),
}

# Largest slot array that is broadcast (words of 64 slots); larger ones are joined by shuffle.
MAX_WORDS = 1 << 22


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _bit_set(bits: Column, slot: Column) -> Column:
    """True when bit ``slot mod 64`` of the word ``bits`` is set."""
    return _shr(bits, slot.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1


def primes_of(preset: str | Sequence[int]) -> tuple[int, ...]:
    """The primes of a named preset, or the given primes."""
    if isinstance(preset, str):
        return PRESETS[preset]
    return tuple(int(p) for p in preset)


def slots(key: str | Column, primes: Sequence[int]) -> Column:
    """Array of the slots a key sets: ``key mod p`` per prime, non-negative."""
    k = F.col(key) if isinstance(key, str) else key
    return F.array(*(F.pmod(k, F.lit(int(p))).cast("bigint") for p in primes))


@dataclass
class BloomFilter:
    """A built filter: its primes and its words table ``(word, bits)``."""

    primes: tuple[int, ...]
    words: DataFrame
    n_slots: int = field(init=False)

    def __post_init__(self) -> None:
        self.n_slots = max(self.primes)

    def stored(self) -> BloomFilter:
        """The same filter with its words checkpointed, so that several probes build it once."""
        ensure_checkpoint_dir(self.words.sparkSession)
        return BloomFilter(self.primes, self.words.checkpoint())

    def lookup(self, alias: str) -> DataFrame:
        """The words table for one probe, broadcast if its size is bounded."""
        words = self.words.alias(alias)
        return F.broadcast(words) if (self.n_slots + 63) // 64 <= MAX_WORDS else words

    def set_slots(self) -> DataFrame:
        """One row per set slot: ``slot``."""
        bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_bit")
        return (
            self.words.select("word", "bits", bit)
            .where(_bit_set(F.col("bits"), F.col("_bit")))
            .select((F.col("word") * 64 + F.col("_bit")).alias("slot"))
        )

    def slots_set(self) -> DataFrame:
        """One row: ``slots_set``, the number of set slots."""
        return self.words.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("slots_set"))


def build(df: DataFrame, key: str, preset: str | Sequence[int], where: Column | None = None) -> BloomFilter:
    """Aggregate a key column into a Bloom filter, optionally from qualifying rows only."""
    primes = primes_of(preset)
    src = df.where(where) if where is not None else df
    slot = F.explode(slots(key, primes)).alias("slot")
    words = (
        src.select(slot)
        .where(F.col("slot").isNotNull())
        .groupBy(F.shiftright(F.col("slot"), 6).alias("word"))
        .agg(F.bit_or(_shl(F.lit(1).cast("bigint"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    )
    return BloomFilter(primes, words)


def build_many(df: DataFrame, key: str, specs: dict[str, tuple[Sequence[int], Column | None]]) -> dict[str, BloomFilter]:
    """Several filters over one table from a single scan.

    ``specs`` maps a filter name to its primes and optional row condition.
    Every row contributes ``(name, slot)`` for each filter it belongs to;
    one grouped ``bit_or`` over ``(name, word)`` builds all word tables, which
    are checkpointed together.
    """
    parts = []
    for name, (primes, where) in specs.items():
        member = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        for p in primes:
            slot = F.pmod(F.col(key), F.lit(int(p))).cast("bigint")
            parts.append(F.when(member & F.col(key).isNotNull(), F.struct(F.lit(name).alias("f"), slot.alias("slot"))))
    entries = df.select(F.explode(F.array(*parts)).alias("_e")).where(F.col("_e").isNotNull())
    words = entries.groupBy(
        F.col("_e.f").alias("f"), F.shiftright(F.col("_e.slot"), 6).alias("word")
    ).agg(F.bit_or(_shl(F.lit(1).cast("bigint"), F.col("_e.slot").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    ensure_checkpoint_dir(df.sparkSession)
    words = words.checkpoint()
    return {
        name: BloomFilter(primes_of(primes), words.where(F.col("f") == F.lit(name)).select("word", "bits"))
        for name, (primes, _) in specs.items()
    }


def probe(df: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Rows of ``df`` whose key has all slots set in ``bloom``.

    One join per prime on the word index, broadcast if bounded; a missing word
    means no bit of it is set, so the inner join already drops the row.
    Every lookup joins the same word table under an alias, so the plans
    below the broadcasts are identical and Spark broadcasts it once.
    """
    out = df
    for idx, p in enumerate(bloom.primes):
        name = f"_bw{idx}"
        words = bloom.lookup(name)
        slot = F.pmod(F.col(key), F.lit(int(p)))
        out = out.join(words, F.shiftright(slot, 6) == F.col(f"{name}.word"), "inner")
        out = out.where(_bit_set(F.col(f"{name}.bits"), slot)).drop(F.col(f"{name}.word"), F.col(f"{name}.bits"))
    return out


def semi_join(df: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Approximate semi-join: all rows with a partner, plus some false positives."""
    return probe(df, key, bloom)


@dataclass
class BloomJoinResult:
    """Rows of a Bloom-pruned join and the pruned sides they were joined from."""

    rows: DataFrame
    probed: dict[str, DataFrame]

    def pass_counts(self) -> dict[str, int]:
        """Rows of each probed side that pass the other side's filter.

        One count per side over the pruned key column only; the filters are
        the same ones the join used.
        """
        return {side: df.count() for side, df in self.probed.items()}


def bloom_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    preset: str | Sequence[int],
    left_where: Column | None = None,
    right_where: Column | None = None,
    two_sided: bool = True,
    filter_qualifying: bool = False,
    left_name: str = "left",
    right_name: str = "right",
) -> BloomJoinResult:
    """Exact inner join after pruning each probed side with the other side's filter.

    * one-sided: the left side is probed against a filter of all right keys;
    * two-sided: additionally the right side is probed against all left keys;
    * ``filter_qualifying``: filters hold only keys of rows meeting their
      side's predicate.

    Pruning never changes the rows: the join is exact and both predicates
    apply (in the same scan stage as the probe).
    """
    probed: dict[str, DataFrame] = {}
    right_filter = build(right, on, preset, right_where if filter_qualifying else None).stored()
    probed_left = probe(left, on, right_filter)
    probed[left_name] = probe(left.select(on), on, right_filter)
    if two_sided:
        left_filter = build(left, on, preset, left_where if filter_qualifying else None).stored()
        probed_right = probe(right, on, left_filter)
        probed[right_name] = probe(right.select(on), on, left_filter)
    else:
        probed_right = right
    if left_where is not None:
        probed_left = probed_left.where(left_where)
    if right_where is not None:
        probed_right = probed_right.where(right_where)
    return BloomJoinResult(probed_left.join(probed_right, on, "inner"), probed)


def preset_join(student: DataFrame, score: DataFrame, preset: str, on: str = "id") -> BloomJoinResult:
    """The filtered student-score join pruned as the named preset prescribes."""
    mode, qualifying = PRESET_MODES[preset]
    return bloom_join(
        student,
        score,
        on,
        preset,
        left_where=student_condition(),
        right_where=score_condition(),
        two_sided=(mode == "two_sided"),
        filter_qualifying=qualifying,
        left_name="student",
        right_name="score",
    )


def _representatives(presets: Sequence[str]) -> dict[str, str]:
    """Each preset mapped to the first preset with the same primes and build rule."""
    first: dict[tuple, str] = {}
    return {n: first.setdefault((PRESETS[n], PRESET_MODES[n][1]), n) for n in presets}


def all_preset_filters(student: DataFrame, score: DataFrame, presets: Sequence[str], on: str = "id"):
    """Every probe of the given presets: ``(preset, probed side, probed rows, filter, building rows)``.

    Filters built from the same table share one scan of it.
    """
    s_where, c_where = student_condition(), score_condition()
    rep = _representatives(presets)
    two_sided = [n for n in presets if PRESET_MODES[n][0] == "two_sided"]
    score_specs = {r: (PRESETS[r], c_where if PRESET_MODES[r][1] else None) for r in set(rep.values())}
    student_specs = {
        r: (PRESETS[r], s_where if PRESET_MODES[r][1] else None) for r in {rep[n] for n in two_sided}
    }
    from_score = build_many(score, on, score_specs)
    from_student = build_many(student, on, student_specs) if student_specs else {}
    out = []
    for n in presets:
        qualifying = PRESET_MODES[n][1]
        out.append((n, "student", student, from_score[rep[n]], score.where(c_where) if qualifying else score))
        if n in two_sided:
            out.append((n, "score", score, from_student[rep[n]], student.where(s_where) if qualifying else student))
    return out


def filter_bits(student: DataFrame, score: DataFrame, presets: Sequence[str] | None = None, on: str = "id") -> DataFrame:
    """Set slots of every preset's filters: ``preset, side, slot``.

    ``side`` names the rows the filter was built from.
    """
    parts = []
    for preset, probed_side, _, bloom, _ in all_preset_filters(student, score, list(presets or PRESETS), on):
        built_from = "score" if probed_side == "student" else "student"
        parts.append(bloom.set_slots().select(F.lit(preset).alias("preset"), F.lit(built_from).alias("side"), "slot"))
    return _union_all(parts)


def probe_flag(df: DataFrame, key: str, bloom: BloomFilter, name: str = "_passes") -> DataFrame:
    """All rows of ``df`` with a boolean column telling whether the key passes ``bloom``."""
    out = df.withColumn(name, F.lit(True))
    for idx, p in enumerate(bloom.primes):
        alias = f"{name}_w{idx}"
        words = bloom.lookup(alias)
        slot = F.pmod(F.col(key), F.lit(int(p)))
        out = out.join(words, F.shiftright(slot, 6) == F.col(f"{alias}.word"), "left")
        bit = F.coalesce(_bit_set(F.col(f"{alias}.bits"), slot), F.lit(False))
        out = out.withColumn(name, F.col(name) & bit).drop(F.col(f"{alias}.word"), F.col(f"{alias}.bits"))
    return out


def pass_counts(student: DataFrame, score: DataFrame, presets: Sequence[str] | None = None, on: str = "id") -> DataFrame:
    """How much each preset prunes, per probed side.

    Each probed table is scanned once: every preset's pass test is a flag
    column (broadcast word lookups in one stage), the exact matches are
    flags from a join with the building side's distinct keys, which tell whether
    a row of the key qualifies, and one aggregate counts them all.
    ``rows_matching`` is an exact semi-join count, so ``false_positives`` is
    exact.
    """
    names = list(presets or PRESETS)
    sides = {
        "student": (student, score, score_condition()),
        "score": (score, student, student_condition()),
    }
    parts = []
    for side, (probed, building, condition) in sides.items():
        relevant = [n for n in names if side == "student" or PRESET_MODES[n][0] == "two_sided"]
        if not relevant:
            continue
        flags = probed.select(on)
        keys = building.groupBy(on).agg(F.bool_or(F.coalesce(condition, F.lit(False))).alias("_match_qualifying"))
        flags = flags.join(keys.withColumn("_match_all", F.lit(True)), on, "left")
        rep = _representatives(relevant)
        specs = {r: (PRESETS[r], condition if PRESET_MODES[r][1] else None) for r in set(rep.values())}
        filters = build_many(building, on, specs)
        for r in specs:
            flags = probe_flag(flags, on, filters[r], name=f"_pass_{r}")
        counts = [F.count(F.lit(1)).alias("rows_in")]
        for n in relevant:
            matched = "_match_qualifying" if PRESET_MODES[n][1] else "_match_all"
            counts.append(F.count_if(F.col(f"_pass_{rep[n]}")).alias(f"_p_{n}"))
            counts.append(F.count_if(F.coalesce(F.col(matched), F.lit(False))).alias(f"_m_{n}"))
        per_preset = F.explode(F.array(*(
            F.struct(F.lit(n).alias("preset"), F.col(f"_p_{n}").alias("rows_passing"), F.col(f"_m_{n}").alias("rows_matching"))
            for n in relevant
        ))).alias("_r")
        rows = flags.agg(*counts).select("rows_in", per_preset).select(
            F.col("_r.preset").alias("preset"), F.lit(side).alias("side"), "rows_in", "_r.rows_passing", "_r.rows_matching"
        )
        # One row per preset: set slots of the filter each preset probed this side with.
        fills = _union_all([filters[rep[n]].slots_set().select(F.lit(n).alias("preset"), "slots_set") for n in relevant])
        parts.append(rows.join(F.broadcast(fills), "preset"))
    out = _union_all(parts)
    return out.select(
        "preset",
        "side",
        "rows_in",
        "rows_passing",
        "rows_matching",
        (F.col("rows_passing") - F.col("rows_matching")).alias("false_positives"),
        "slots_set",
    )


def false_positives(student: DataFrame, score: DataFrame, presets: Sequence[str] | None = None, on: str = "id") -> DataFrame:
    """Probed keys that pass a filter although no building row has them.

    The keys of a side are counted and matched once for all presets; those without a
    building row then have one flag per filter.
    """
    names = list(presets or PRESETS)
    tasks = int(student.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rep = _representatives(names)
    parts = []
    for side, probed, building, condition in (("student", student, score, score_condition()), ("score", score, student, student_condition())):
        relevant = [n for n in names if side == "student" or PRESET_MODES[n][0] == "two_sided"]
        if not relevant:
            continue
        specs = {r: (PRESETS[r], condition if PRESET_MODES[r][1] else None) for r in dict.fromkeys(rep[n] for n in relevant)}
        filters = build_many(building, on, specs)
        # A fixed number of partitions: keys are few bytes in a shuffle, but many times that in a task.
        held = building.select(on, F.coalesce(condition, F.lit(False)).alias("_q")).distinct().repartition(tasks, on)
        held = held.groupBy(on).agg(F.bool_or("_q").alias("_match_qualifying")).withColumn("_match_all", F.lit(True))
        keys = probed.groupBy(on).agg(F.count(F.lit(1)).alias("rows"))
        absent = keys.join(held, on, "left").where(~F.coalesce("_match_qualifying", F.lit(False)))
        for r in specs:
            absent = probe_flag(absent, on, filters[r], name=f"_pass_{r}")
        built = {n: F.lit(False) if PRESET_MODES[n][1] else F.col("_match_all").isNotNull() for n in relevant}
        slipped = [F.when(F.col(f"_pass_{rep[n]}") & ~built[n], F.lit(n)) for n in relevant]
        found = absent.select(F.explode(F.array_compact(F.array(*slipped))).alias("preset"), F.lit(side).alias("side"), on, "rows")
        parts.append(found.withColumnRenamed(on, "id"))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_report(student: DataFrame, score: DataFrame, presets: Sequence[str] | None = None, on: str = "id") -> DataFrame:
    """Fill of each preset's probed filters, with expected and measured false-positive rates."""
    names = list(presets or PRESETS)
    spark = student.sparkSession
    # One row per preset: a table bounded by the preset list, safe to broadcast.
    shapes = spark.createDataFrame(
        [(n, max(PRESETS[n]), len(PRESETS[n])) for n in names], "preset string, slots bigint, hashes int"
    )
    counts = pass_counts(student, score, names, on).join(F.broadcast(shapes), "preset")
    fill = F.col("slots_set").cast("double") / F.col("slots").cast("double")
    absent = F.col("rows_in") - F.col("rows_matching")
    return counts.select(
        "preset",
        "side",
        "slots",
        "hashes",
        "slots_set",
        fill.alias("fill"),
        F.pow(fill, F.col("hashes")).alias("expected_fp_rate"),
        F.when(absent > 0, F.col("false_positives").cast("double") / absent.cast("double")).alias("measured_fp_rate"),
    )


# Bits of each of a block's words that a key chooses among, and a block's most words.
_BITS, _BLOCK_WORDS = 64, 8
# Largest number of blocks that is broadcast (64 bytes each).
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BlockDesign:
    """``blocks`` blocks of ``words`` words; a key sets one bit in each word of its block."""

    blocks: int
    words: int
    expected_fp: float

    @property
    def broadcastable(self) -> bool:
        """Whether the blocks are few enough to send to every executor."""
        return self.blocks <= MAX_BLOCKS


def _block_fp(load: float, words: int) -> float:
    """False-positive rate with ``load`` keys per block on average, whose number varies as Poisson's."""
    rate, chance, keys = 0.0, math.exp(-load), 0
    while keys < load or chance > 1e-15:
        rate += chance * (1 - (1 - 1 / _BITS) ** keys) ** words
        keys += 1
        chance *= load / keys
    return rate


def design_blocks(keys: int, target_fp: float) -> BlockDesign:
    """The smallest filter that holds ``keys`` distinct keys at false-positive rate ``target_fp``."""
    designs = []
    for words in range(1, _BLOCK_WORDS + 1):
        low, high = 0.0, 500.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if _block_fp(middle, words) <= target_fp else (low, middle)
        if low > 0:
            blocks = max(math.ceil(keys / low), 1)
            designs.append((blocks * words, BlockDesign(blocks, words, _block_fp(keys / blocks, words))))
    return min(designs, key=lambda found: found[0])[1]


@dataclass
class BlockedBloom:
    """A filter whose table ``blocks`` has one row ``block, w0, w1, ...`` per block in use."""

    design: BlockDesign
    blocks: DataFrame

    @staticmethod
    def _place(design: BlockDesign, key: str) -> tuple[Column, list[Column]]:
        """A key's block, and its bit in each of the block's words."""
        bits = F.xxhash64(F.lit(1), F.col(key))
        return F.pmod(F.xxhash64(F.col(key)), F.lit(design.blocks)), [F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(design.words)]

    @classmethod
    def build(cls, df: DataFrame, key: str, design: BlockDesign) -> BlockedBloom:
        """OR the keys of each block together; null keys are left out."""
        block, bits = cls._place(design, key)
        words = [F.bit_or(_shl(F.lit(1).cast("bigint"), F.col(f"w{i}"))).alias(f"w{i}") for i in range(design.words)]
        rows = df.where(F.col(key).isNotNull()).select(block.alias("block"), *(bit.alias(f"w{i}") for i, bit in enumerate(bits)))
        return cls(design, rows.groupBy("block").agg(*words))

    def flag(self, df: DataFrame, key: str, name: str = "_passes") -> DataFrame:
        """All rows of ``df`` with a boolean column: may the filter hold the key?  One join on the block."""
        block, bits = self._place(self.design, key)
        found = self.blocks.select(F.col("block").alias("_block"), *(F.col(f"w{i}").alias(f"_w{i}") for i in range(self.design.words)))
        joined = df.join(F.broadcast(found) if self.design.broadcastable else found, block == F.col("_block"), "left")
        held = reduce(lambda a, b: a & b, (_bit_set(F.col(f"_w{i}"), bit) for i, bit in enumerate(bits)))
        return joined.withColumn(name, F.coalesce(held & F.col(key).isNotNull(), F.lit(False))).drop(*found.columns)

    def semi_join(self, df: DataFrame, key: str) -> DataFrame:
        """All rows of ``df`` whose key the filter may hold."""
        return self.flag(df, key, "_held").where("_held").drop("_held")


def sizing_report(student: DataFrame, score: DataFrame, target_fp: float = 0.01, on: str = "id") -> DataFrame:
    """Filters sized for ``target_fp`` from each side's distinct keys, with the rate they achieve.

    One row per probed side: ``side, keys, target_fp, blocks, slots, hashes,
    expected_fp, measured_fp, broadcastable``.  ``measured_fp`` is the share of
    probed rows without a partner that pass, measured by building the designed
    filter and probing the other table once.  ``broadcastable`` tells whether its
    blocks are broadcast or joined by shuffle.
    """
    parts = []
    for side, probed, building in (("student", student, score), ("score", score, student)):
        keys = building.select(on).distinct()
        n_keys = keys.count()
        design = design_blocks(n_keys, target_fp)
        flagged = BlockedBloom.build(keys, on, design).flag(probed.select(on), on)
        row = flagged.join(keys.withColumn("_match", F.lit(True)), on, "left").agg(
            F.count_if(F.col("_passes") & F.col("_match").isNull()).alias("fp"),
            F.count_if(F.col("_match").isNull()).alias("absent"),
        ).first()
        measured = row["fp"] / row["absent"] if row["absent"] else None
        parts.append((side, n_keys, float(target_fp), design.blocks, design.blocks * design.words * _BITS, design.words, design.expected_fp, measured, design.broadcastable))
    schema = (
        "side string, keys bigint, target_fp double, blocks bigint, slots bigint, hashes int, "
        "expected_fp double, measured_fp double, broadcastable boolean"
    )
    # Two summary rows computed from distributed counts and probes.
    return student.sparkSession.createDataFrame(parts, schema)


__all__ = [
    "PRESETS",
    "PRESET_MODES",
    "BloomFilter",
    "BloomJoinResult",
    "build",
    "probe",
    "semi_join",
    "bloom_join",
    "preset_join",
    "all_preset_filters",
    "build_many",
    "fill_report",
    "sizing_report",
    "design_blocks",
    "BlockDesign",
    "BlockedBloom",
    "filter_bits",
    "pass_counts",
    "false_positives",
    "slots",
    "primes_of",
    "probe_flag",
]
