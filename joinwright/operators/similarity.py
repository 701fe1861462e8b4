"""Bag-of-q-grams Jaccard similarity joins.

An entry's bag holds its overlapping q-grams with counts.  For entries x and
y, ``common`` is the size of the bag intersection (sum of smaller counts),
``union_size = |x| + |y| - common`` with ``|s| = length(s) - q + 1``, and the
distance is ``1 - common / union_size``.

Exact join (:func:`jaccard_join`).  Two entries within distance ``d`` (similarity
``t = 1 - d``) differ in at most ``h = (|x| + |y|) * (1 - t) / (1 + t)`` tokens ``(gram, k)``,
``k = 1..count``.  If all tokens are dealt to ``h + 1`` parts by their hash, the two bags
are therefore equal in at least one part (Arasu, Ganti and Kaushik 2006).  Each entry
has one signature per part, made for the sizes its partners can have, and entries that
share a signature are compared.  A part holds about ``(|x| + |y|) / 2 h`` tokens, six
at distance 0.15, so few entries share one by chance, however common the single grams are.
Words of token parities, which differ in at most ``h`` bits, drop nearly all
other pairs inside the join; what is left is verified on the strings.  No pair is lost:
both filters are exact consequences of the threshold.

Approximate join (:func:`approximate_jaccard_join`).  Banded MinHash over
the bags, each a set of tokens ``(gram, k)`` for ``k = 1..count``, proposes candidates;
the same exact verification guarantees no wrong pair, and the banding makes a
missed pair unlikely.

Overlaps of all pairs, near or not, are counted by :mod:`joinwright.operators.overlaps`.

All pairings of a hot key (a gram or signature shared by very many entries) go
through :func:`joinwright.operators.skew.chunked_pair_join`, which splits
the key into bounded cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwright.functions.distance import band_condition, jaccard_distance, min_similarity
from joinwright.functions.qgrams import bag_tokens, qgram_array, qgram_count
from joinwright.operators.ordered import rank_within_groups
from joinwright.operators.overlaps import bag_overlaps
from joinwright.operators.skew import DEFAULT_CHUNK_SIZE, chunked_pair_join
from joinwright.session import ensure_checkpoint_dir

PAIR_COLUMNS = ("x", "y", "common", "union_size", "distance")


# ---------------------------------------------------------------- profiles

def qgram_profile(entries: DataFrame, q: int = 2, entry: str = "entry", keys: tuple[str, ...] = ("side",)) -> DataFrame:
    """Count each entry's overlapping q-grams: ``keys..., entry, gram, n``.

    ``entries`` should be deduplicated per key (a repeated entry would be
    counted once per copy).  Grams are exploded and counted with a grouped
    count, which Spark combines on the map side.
    """
    named = entries.select(*keys, F.col(entry).alias("entry"))
    grams = named.select(*keys, "entry", F.explode(qgram_array(F.col("entry"), q)).alias("gram"))
    return grams.groupBy(*keys, "entry", "gram").agg(F.count(F.lit(1)).alias("n"))


def qgram_postings(profile: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, keys: tuple[str, ...] = ("side",)) -> DataFrame:
    """Inverted index ``keys..., gram, chunk, postings`` in chunks of ``chunk_size``.

    Entries of a gram are ordered bytewise; the k-th (from 0) goes to chunk
    ``k // chunk_size``.  Ranks come from :func:`rank_within_groups`, which
    splits a hot gram over several tasks; each chunk is then one bounded
    group of at most ``chunk_size`` postings.
    """
    ranked = rank_within_groups(profile, [*keys, "gram"], ["entry"], out="_rank")
    chunked = ranked.withColumn("chunk", (F.col("_rank") / F.lit(chunk_size)).cast("int"))
    grouped = chunked.groupBy(*keys, "gram", "chunk").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("entry"), F.col("n").cast("bigint").alias("n")))).alias("_p")
    )
    postings = F.transform(F.col("_p"), lambda p: F.struct(p["entry"].alias("entry"), p["n"].alias("n")))
    return grouped.select(*keys, "gram", "chunk", postings.alias("postings"))


def gram_frequency(profile: DataFrame) -> DataFrame:
    """Per gram: entries containing it on each side and the pairs it produces."""
    counts = profile.groupBy("gram").agg(
        F.count_if(F.col("side") == "left").alias("left_entries"),
        F.count_if(F.col("side") == "right").alias("right_entries"),
    )
    return counts.withColumn("candidate_pairs", F.col("left_entries") * F.col("right_entries"))


def index_entries(entries: DataFrame) -> DataFrame:
    """Add ``eid``, the 128-bit MD5 digest of ``entry``.

    Every task computes it alone, and shuffles carry 16 bytes instead of a title.
    """
    return entries.withColumn("eid", F.unhex(F.md5("entry")))


def _spread(entries: DataFrame) -> DataFrame:
    """The entries in a fixed number of partitions, since work on an entry far outweighs its bytes."""
    return entries.repartition(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "entry")


def number_entries(entries: DataFrame, token_q: int | None = None) -> DataFrame:
    """Add ``eid``, a number of its own for each row, and keep the rows under the checkpoint folder.

    Joins and aggregates over pairs of entries carry two numbers instead of two
    digests.  Only rows of one call can be compared by these numbers.
    With ``token_q``, the rows also get the tokens of their grams of that length.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    entries = _spread(entries)
    if token_q:
        entries = _with_tokens(entries, token_q)
    return entries.withColumn("eid", F.monotonically_increasing_id()).checkpoint()


def indexed_profile(indexed: DataFrame, q: int = 2, keys: tuple[str, ...] = ("side",)) -> DataFrame:
    """q-gram counts keyed by entry id: ``keys..., eid, size, gram, n``."""
    sized = indexed.select(*keys, "eid", "entry", qgram_count("entry", q).alias("size"))
    grams = sized.select(*keys, "eid", "size", F.explode(qgram_array(F.col("entry"), q)).alias("gram"))
    return grams.groupBy(*keys, "eid", "size", "gram").agg(F.count(F.lit(1)).alias("n"))


def _dims(indexed: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = indexed.where(F.col("side") == "left").select(F.col("eid").alias("xid"), F.col("entry").alias("x"))
    right = indexed.where(F.col("side") == "right").select(F.col("eid").alias("yid"), F.col("entry").alias("y"))
    return left, right


def name_pairs(pairs: DataFrame, left_dim: DataFrame, right_dim: DataFrame) -> DataFrame:
    """Replace ``xid, yid`` by the strings ``x, y`` (one lookup join per side)."""
    named = pairs.join(left_dim, "xid", "inner").join(right_dim, "yid", "inner")
    rest = [c for c in pairs.columns if c not in ("xid", "yid")]
    return named.select("x", "y", *rest)


def candidate_pairs(entries: DataFrame, q: int = 2, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every left-right pair through every gram they share: ``x, y, gram, shared``.

    ``entries`` has ``side, entry``, deduplicated per side.  The titles go into the
    join with their grams, since pairs far outnumber them and would have to be
    shuffled to be given their titles later.
    """
    profile = qgram_profile(entries, q)
    left = profile.where(F.col("side") == "left").select("gram", F.col("entry").alias("x"), F.col("n").alias("n_x"))
    right = profile.where(F.col("side") == "right").select("gram", F.col("entry").alias("y"), F.col("n").alias("n_y"))
    pairs = chunked_pair_join(left, right, "gram", chunk_size)
    return pairs.select("x", "y", "gram", F.least("n_x", "n_y").cast("bigint").alias("shared"))


def with_distance(overlap: DataFrame, q: int = 2) -> DataFrame:
    """Add ``union_size`` and ``distance`` from the string lengths and ``common``."""
    union = qgram_count("x", q) + qgram_count("y", q) - F.col("common")
    return overlap.withColumn("union_size", union.cast("bigint")).withColumn(
        "distance", jaccard_distance(F.col("common"), F.col("union_size"))
    )


# ---------------------------------------------------------------- tokens

def _tokens(profile: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys..., eid, size, gram, k``: the bag as a set of (gram, k) tokens."""
    return profile.select(*keys, "eid", "size", "gram", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k"))


def _length_ok(sx: str, sy: str, max_distance) -> F.Column:
    a, b = min_similarity(max_distance)
    return F.lit(b) * F.least(sx, sy) >= F.lit(a) * F.greatest(sx, sy)


def _most_differences(sizes: F.Column, max_distance) -> F.Column:
    """Grams in which two bags of ``sizes`` grams together can differ within the distance."""
    a, b = min_similarity(max_distance)
    return F.floor(F.lit(b - a) * sizes / F.lit(a + b))


def _parts_for(longer: F.Column, max_distance) -> F.Column:
    """Parts for pairs whose longer bag has ``longer`` grams.

    Above 16 differences the number is rounded up, by an eighth at most, so that a long
    entry needs few different numbers of parts for all sizes of its partners.
    """
    most = _most_differences(F.lit(2) * longer, max_distance)
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.greatest(most, F.lit(1)))) - F.lit(3), F.lit(0)))
    return (F.ceil(most / step) * step + F.lit(1)).cast("int")


def _parities(tokens: F.Column) -> F.Column:
    """A 64-bit word in which every token flips one bit."""
    def flip(word: F.Column, token: F.Column) -> F.Column:
        return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(token, 16), F.lit(64)).cast("int")))

    return F.aggregate(tokens, F.lit(0).cast("bigint"), flip)


def _dealt(tokens: F.Column, parts: F.Column, bits: int = 0) -> F.Column:
    """The tokens in ``parts`` arrays, by their hash without its last ``bits`` bits."""
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.filter(tokens, lambda t: F.pmod(F.shiftright(t, bits), parts) == i))


def _with_tokens(entries: DataFrame, q: int) -> DataFrame:
    """Add ``tokens``, the sorted hashes of an entry's tokens.

    Signatures read them once per part, so they are worked out before a checkpoint.
    """
    return entries.withColumn("tokens", F.sort_array(F.transform(bag_tokens("entry", q), lambda t: F.xxhash64(t))))


def _signatures(indexed: DataFrame, side: str, q: int, max_distance, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per signature of an entry: ``sig``, its id, its size and its parities.

    ``indexed`` is a checkpoint with the ``tokens`` of :func:`_with_tokens`.

    The columns are named for the ``x`` or the ``y`` side of a pair: ``xid, sx, px, wx``.
    One word of parities tells short entries apart; long ones also have ``wx``, a list of
    words as long as that of all partners with the same signature.
    """
    a, b = min_similarity(max_distance)
    # Columns beside an explode are computed once per row it makes, so all others come before it.
    rows = indexed.select(*keys, "eid", qgram_count("entry", q).alias("size"), "tokens", _parities(F.col("tokens")).alias("word"))
    longest = F.floor(F.col("size") * F.lit(b) / F.lit(a)).cast("int")
    parts = F.array_distinct(F.transform(F.sequence("size", longest), lambda longer: _parts_for(longer, max_distance)))
    rows = rows.withColumn("parts", F.explode(parts))
    words = F.transform(_dealt(F.col("tokens"), F.ceil(F.col("parts") / F.lit(8)).cast("int"), 40), _parities)
    rows = rows.withColumn("words", F.when(F.col("parts") > 8, words))
    # Many parts are dealt in two steps, since each step reads all tokens once per part.
    groups = F.when(F.col("parts") > 32, F.ceil(F.sqrt("parts"))).otherwise(F.lit(1)).cast("int")
    each = F.ceil(F.col("parts") / groups).cast("int")
    signatures = F.flatten(F.transform(
        _dealt(F.col("tokens"), groups), lambda group, i: F.transform(_dealt(group, each, 24), lambda part, j: F.xxhash64("parts", i, j, part))
    ))
    return rows.select(
        *keys,
        F.col("eid").alias(f"{side}id"),
        F.col("size").alias(f"s{side}"),
        F.col("word").alias(f"p{side}"),
        F.col("words").alias(f"w{side}"),
        F.explode(signatures).alias("sig"),
    )


def _candidates(left: DataFrame, right: DataFrame, max_distance, chunk_size: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs ``keys..., xid, yid`` that share ``keys`` and a signature and may be near enough.

    A gram in which two bags differ changes one bit of their parities at most.
    """
    most = _most_differences(F.col("sx") + F.col("sy"), max_distance)
    pairs = chunked_pair_join(left, right, [*keys, "sig"], chunk_size).where(_length_ok("sx", "sy", max_distance))
    pairs = pairs.where(F.bit_count(F.col("px").bitwiseXOR(F.col("py"))) <= most)
    changed = F.aggregate(F.zip_with("wx", "wy", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + F.coalesce(bits, F.lit(0)))
    return pairs.where(F.col("wx").isNull() | F.col("wy").isNull() | (changed <= most)).select(*keys, "xid", "yid").distinct()


def _verify(cand: DataFrame, left_dim: DataFrame, right_dim: DataFrame, q: int, max_distance, keep_zero: bool) -> DataFrame:
    """The strings, exact overlap and distance of candidate id pairs that pass the band test."""
    keys = [c for c in cand.columns if c not in ("xid", "yid")]
    pairs = name_pairs(cand, left_dim, right_dim)
    common = F.size(F.array_intersect(bag_tokens("x", q), bag_tokens("y", q))).cast("bigint")
    sizes = qgram_count("x", q) + qgram_count("y", q)
    # As a filter on rows, the test would compute the overlap several times.
    near = F.filter(F.array(common), lambda n: band_condition(n, sizes - n, max_distance, keep_zero))
    return with_distance(pairs.select(*keys, "x", "y", F.explode(near).alias("common")), q).select(*keys, *PAIR_COLUMNS)


def _side(entries: DataFrame, column: str, keys: tuple[str, ...] = ()) -> DataFrame:
    return entries.select(*keys, F.col(column).alias("entry")).distinct()


def _two_sides(left: DataFrame, right: DataFrame, column: str, q: int) -> DataFrame:
    return (
        _side(left, column).withColumn("side", F.lit("left"))
        .unionByName(_side(right, column).withColumn("side", F.lit("right")))
        .where(F.length("entry") >= q)
    )


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    q: int = 2,
    max_distance=0.15,
    keep_zero: bool = False,
    column: str = "entry",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Every left-right pair with ``0 < distance <= max_distance``, exactly.

    ``left`` and ``right`` carry the strings in ``column``; each side is
    deduplicated.  With ``keep_zero=True`` pairs of equal bags are kept too.
    Returns ``x, y, common, union_size, distance``.
    """
    indexed = number_entries(_two_sides(left, right, column, q), q)
    left_entries, right_entries = (indexed.where(F.col("side") == side) for side in ("left", "right"))
    cand = _candidates(_signatures(left_entries, "x", q, max_distance), _signatures(right_entries, "y", q, max_distance), max_distance, chunk_size)
    return _verify(cand, *_dims(indexed), q, max_distance, keep_zero)


def self_jaccard_join(
    entries: DataFrame,
    q: int = 2,
    max_distance=0.15,
    keep_zero: bool = False,
    column: str = "entry",
    both_orientations: bool = False,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    within: str | None = None,
) -> DataFrame:
    """Pairs of different entries of one list within the band.

    Each unordered pair appears once with ``x < y`` (bytewise), or in both
    orientations with ``both_orientations=True``.  With ``within``, only entries that
    are equal in that column are compared, and the pairs carry it.
    """
    keys = (within,) if within else ()
    indexed = number_entries(_side(entries, column, keys).where(F.length("entry") >= q), q)
    left, right = (_signatures(indexed, side, q, max_distance, keys) for side in "xy")
    cand = _candidates(left, right, max_distance, chunk_size, keys).where(F.col("xid") < F.col("yid"))
    left_dim = indexed.select(F.col("eid").alias("xid"), F.col("entry").alias("x"))
    right_dim = indexed.select(F.col("eid").alias("yid"), F.col("entry").alias("y"))
    pairs = _verify(cand, left_dim, right_dim, q, max_distance, keep_zero)
    # Each unordered pair was verified once; orient it by the strings.
    measures = (*keys, "common", "union_size", "distance")
    ordered = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), *measures)
    if both_orientations:
        return ordered.unionByName(ordered.select(F.col("y").alias("x"), F.col("x").alias("y"), *measures))
    return ordered


# ---------------------------------------------------------------- approximate

def approximate_jaccard_join(
    left: DataFrame,
    right: DataFrame,
    q: int = 2,
    max_distance=0.15,
    bands: int = 10,
    rows_per_band: int = 5,
    column: str = "entry",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Pairs within the band found by banded MinHash; never a wrong pair.

    Each entry gets ``bands * rows_per_band`` MinHash values over its token
    set (``xxhash64`` of the token and the hash number, minimised by a
    grouped aggregate).  Entries agreeing on all values of some band become
    candidates; a pair at the similarity bound ``t`` is missed with
    probability ``(1 - t**rows_per_band) ** bands`` (0.3% for the defaults at
    t = 0.85).  Candidates are verified exactly.
    """
    indexed = index_entries(_two_sides(left, right, column, q))
    keys = ("side",)
    tokens = _tokens(indexed_profile(indexed, q, keys), keys)
    n_hash = bands * rows_per_band
    mins = tokens.groupBy("side", "eid", "size").agg(
        *(F.min(F.xxhash64("gram", "k", F.lit(i))).alias(f"_m{i}") for i in range(n_hash))
    )
    band_keys = F.array(
        *(
            F.struct(
                F.lit(band).alias("band"),
                F.xxhash64(*(F.col(f"_m{band * rows_per_band + j}") for j in range(rows_per_band))).alias("bkey"),
            )
            for band in range(bands)
        )
    )
    banded = mins.select("side", "eid", "size", F.explode(band_keys).alias("_b")).select(
        "side", "eid", "size", "_b.band", "_b.bkey"
    )
    lb = banded.where(F.col("side") == "left").select("band", "bkey", F.col("eid").alias("xid"), F.col("size").alias("sx"))
    rb = banded.where(F.col("side") == "right").select("band", "bkey", F.col("eid").alias("yid"), F.col("size").alias("sy"))
    cand = chunked_pair_join(lb, rb, ["band", "bkey"], chunk_size)
    cand = cand.where(_length_ok("sx", "sy", max_distance)).select("xid", "yid").distinct()
    return _verify(cand, *_dims(indexed), q, max_distance, keep_zero=False)


# ---------------------------------------------------------------- reports

def equal_bag_pairs(left: DataFrame, right: DataFrame, q: int = 2, column: str = "entry",
                    chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Left-right pairs whose bags are identical: ``x, y, common, equal_text``.

    Bags are compared through a canonical signature (the sorted array of
    ``(gram, count)``), so the join is an equi-join on the signature.
    """
    entries = _side(left, column).withColumn("side", F.lit("left")).unionByName(
        _side(right, column).withColumn("side", F.lit("right"))
    ).where(F.length("entry") >= q)
    profile = qgram_profile(entries, q)
    sigs = profile.groupBy("side", "entry").agg(F.array_sort(F.collect_list(F.struct("gram", "n"))).alias("sig"))
    ls = sigs.where(F.col("side") == "left").select("sig", F.col("entry").alias("x"))
    rs = sigs.where(F.col("side") == "right").select("sig", F.col("entry").alias("y"))
    pairs = chunked_pair_join(ls, rs, "sig", chunk_size)
    return pairs.select(
        "x", "y", qgram_count("x", q).cast("bigint").alias("common"), (F.col("x") == F.col("y")).alias("equal_text")
    )


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """For each x, the pairs of greatest ``common / union_size`` (ties kept).

    Ratios of integers below 2**26 are distinct as doubles whenever they are
    distinct as fractions, so the comparison is exact.
    """
    ratio = F.col("common").cast("double") / F.col("union_size").cast("double")
    scored = pairs.withColumn("_ratio", ratio)
    best = scored.groupBy("x").agg(F.max("_ratio").alias("_best"))
    return scored.join(best, "x", "inner").where(F.col("_ratio") == F.col("_best")).select(*PAIR_COLUMNS)


def suggestions_for_unmatched(entries: DataFrame, max_distance=0.15, q: int = 2, top: int = 3) -> DataFrame:
    """The ``top`` closest left entries of each right entry that has none within ``max_distance``.

    Returns ``y, rank, x, distance``; an entry that shares no gram with the left list
    has one row with nulls.  The closest pair alone tells whether an entry is
    matched, so only the best few pairs of each are kept, already where they are counted.
    """
    a, b = min_similarity(max_distance)
    ratio = F.col("common").cast("double") / F.col("union_size")
    order = Window.partitionBy("y").orderBy(ratio.desc(), "x")
    best = with_distance(bag_overlaps(entries, q, closest=top), q).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    near = F.lit(b) * F.col("common") >= F.lit(a) * F.col("union_size")
    best = best.withColumn("_matched", F.max(near).over(Window.partitionBy("y")))
    right = entries.where(F.col("side") == "right").select(F.col("entry").alias("y")).distinct()
    rows = right.join(best, "y", "left").where(~F.coalesce("_matched", F.lit(False)))
    return rows.select("y", F.coalesce("rank", F.lit(1)).alias("rank"), "x", "distance")


# ---------------------------------------------------------------- static index

class StaticIndex:
    """The signatures of a fixed left list, for matching arriving right entries.

    An entry's signatures depend on nothing but the entry, so each batch of right
    entries is matched exactly against the stored ones of the left list.
    """

    def __init__(self, entries: DataFrame, signatures: DataFrame, q: int, max_distance) -> None:
        self.entries = entries          # xid, x
        self.signatures = signatures    # xid, sx, px, wx, sig
        self.q = q
        self.max_distance = max_distance

    @classmethod
    def build(cls, left: DataFrame, q: int = 2, max_distance=0.15, column: str = "entry") -> "StaticIndex":
        """The index tables as DataFrames (stage them to reuse across batches)."""
        ensure_checkpoint_dir(left.sparkSession)
        indexed = _with_tokens(index_entries(_spread(_side(left, column).where(F.length("entry") >= q))), q).checkpoint()
        entries = indexed.select(F.col("eid").alias("xid"), F.col("entry").alias("x"))
        return cls(entries, _signatures(indexed, "x", q, max_distance), q, max_distance)

    def match(self, right: DataFrame, column: str = "entry", chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
        """Pairs of the left list and ``right`` within the band: ``x, y, common, union_size, distance``."""
        indexed = number_entries(_side(right, column).where(F.length("entry") >= self.q), self.q)
        cand = _candidates(self.signatures, _signatures(indexed, "y", self.q, self.max_distance), self.max_distance, chunk_size)
        right_dim = indexed.select(F.col("eid").alias("yid"), F.col("entry").alias("y"))
        return _verify(cand, self.entries, right_dim, self.q, self.max_distance, keep_zero=False)
