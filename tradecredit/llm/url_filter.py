"""Filtering URLs by rules and a ratio of two character language models.

Rules accept or reject parts of hosts. The URLs that they decide train two
variable-order Markov models of characters, one of accepted and one of
rejected URLs. Any other URL is judged by the difference of its
log-likelihoods under the two, per character, against a threshold that is
calibrated on decided URLs held out from training.

All decided URLs are counted, those held out once the threshold is set. Counts
are exact. A character's chance depends only on itself and the four before it,
so each distinct run of five is judged once, in a table that URLs are joined to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.session import work_root

# Contexts of 0 to 4 characters.
ORDERS = 5
# How many observations the shorter context's estimate weighs.
SMOOTHING = 2.0
HELD_OUT = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ``://`` and the path up to ``?`` or ``#``; empty without one."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def decided_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule that fits, or null. A rule ``host/path`` fits its host, all subdomains and all longer paths."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def character_runs(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every URL the position of the URL, and the byte with the four before it as one number.

    The byte itself comes last. Runs never reach into the URL before; they
    start with zeros instead.
    """
    texts = [b"\x00" * (ORDERS - 1) + (u.as_py() or b"") for u in urls]
    sizes = np.array([len(t) - ORDERS + 1 for t in texts], np.int64)
    codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(sizes.sum()) + (owner + 1) * (ORDERS - 1)
    return owner, sum(codes[at - back] << 8 * back for back in range(ORDERS))


def runs_of(urls: DataFrame) -> DataFrame:
    """``(url_id, run, n)``: how often each run stands in each URL of ``(url_id, url)``."""

    def split(batches):
        for batch in batches:
            for begin in range(0, len(batch), 1024):
                part = batch.slice(begin, 1024)
                owner, run = character_runs(part["url"])
                # The position and the run fit into one number.
                both, n = np.unique(owner << 8 * ORDERS | run, return_counts=True)
                ids = part["url_id"].to_numpy()[both >> 8 * ORDERS]
                yield pa.RecordBatch.from_pydict({"url_id": ids, "run": both & ((1 << 8 * ORDERS) - 1), "n": n})

    return urls.select("url_id", "url").mapInArrow(split, "url_id long, run long, n long")


def totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row the sum of the counts of all rows with its key."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, counts)[place]


def run_ratios(seen: DataFrame, sides: list[str]) -> DataFrame:
    """The log-likelihood of each run's last character under each of the counts ``sides``, as ``(run, *sides)``.

    ``seen`` has one row for each distinct run. The counts of contexts of up
    to one character are sent to every task, as there are at most 65,536.
    Longer contexts lie within the group of runs that share the two
    characters before the last.
    """
    pairs = seen.groupBy((F.col("run") % 65536).alias("pair")).agg(*[F.sum(s).alias(s) for s in sides]).toArrow()
    short = np.zeros((len(sides), 256, 256))
    for table, side in zip(short, sides):
        table.ravel()[pairs["pair"].to_numpy()] = pairs[side].to_numpy()

    def judge(group: pa.Table) -> pa.Table:
        run, out = group["run"].to_numpy(), {}
        before, last = run >> 8 & 255, run & 255
        for table, side in zip(short, sides):
            counts = group[side].to_numpy().astype(float)
            chance = (table.sum(0)[last] + SMOOTHING / 256) / (table.sum() + SMOOTHING)
            chance = (table[before, last] + SMOOTHING * chance) / (table.sum(1)[before] + SMOOTHING)
            for order in range(2, ORDERS):
                gram = run & ((1 << 8 * (order + 1)) - 1)
                chance = (totals(gram, counts) + SMOOTHING * chance) / (totals(gram >> 8, counts) + SMOOTHING)
            out[side] = np.log(chance)
        return pa.table({"run": run, **out})

    kinds = ", ".join(f"{s} double" for s in sides)
    return seen.groupBy(F.shiftright("run", 8) % 65536).applyInArrow(judge, f"run long, {kinds}")


def best_threshold(scores: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both sides counting alike."""
    rows = scores.groupBy(F.round("ratio", 2).alias("at")).agg(*[F.sum(F.when(F.col("allowed") == side, F.col("times")).otherwise(0)).alias(name) for name, side in (("yes", True), ("no", False))])
    rows = sorted(rows.collect())
    yes, no = sum(r.yes for r in rows), sum(r.no for r in rows)
    if not yes or not no:
        return 0.0
    best, threshold, missed, caught = 0.0, 0.0, 0, 0
    for row, after in zip(rows, [*rows[1:], None]):
        missed, caught = missed + row.yes, caught + row.no
        if after and caught / no - missed / yes > best:
            best, threshold = caught / no - missed / yes, (row["at"] + after["at"]) / 2
    return threshold


def judge_urls(pages: DataFrame, rules: dict[str, bool]) -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps ``host/path`` to whether it is allowed. Keeps the columns of
    ``pages`` and adds ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``ratio`` (the models' difference per character; above 0 speaks for
    allowing) and ``verdict``, ``allow`` or ``block``: the rule's, else the
    models'. If no URL is accepted or none is rejected by rules, all others are
    allowed. A null URL has an empty host and path and is judged as an empty
    text. An empty table gives an empty result. Input columns with the names of
    added ones are replaced.
    """
    work_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", decided_rule(F.col("host"), F.col("path"), rules))
    allowed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(ok)) for r, ok in rules.items()], F.lit(None).cast("boolean"))
    urls = judged.select(F.col("url").cast("binary").alias("url"), allowed.alias("allowed")).filter("url is not null")
    urls = urls.groupBy("url").agg(F.first("allowed").alias("allowed"), F.count("*").alias("times"))
    urls = urls.withColumns({"held_out": F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0, "url_id": F.monotonically_increasing_id()}).checkpoint()
    runs = runs_of(urls)

    # Counts of rejected and accepted URLs, without those held out and with them.
    sides = {"no": ~F.col("allowed") & ~F.col("held_out"), "yes": F.col("allowed") & ~F.col("held_out"), "all_no": ~F.col("allowed"), "all_yes": F.col("allowed")}
    counted = runs.join(urls.select("url_id", "allowed", "held_out", "times"), "url_id")
    seen = counted.groupBy("run").agg(*[F.sum(F.when(which, F.col("n") * F.col("times")).otherwise(0)).alias(side) for side, which in sides.items()]).checkpoint()
    ratios = run_ratios(seen, list(sides)).select("run", (F.col("yes") - F.col("no")).alias("tuning"), (F.col("all_yes") - F.col("all_no")).alias("ratio"))
    mean = lambda name: (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
    scores = runs.join(ratios, "run").groupBy("url_id").agg(mean("tuning"), mean("ratio"))
    scores = urls.join(scores, "url_id", "left").fillna(0.0, ["tuning", "ratio"]).checkpoint()

    trained = scores.filter("not held_out").agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).first()
    decided = scores.filter("held_out and allowed is not null").select("allowed", "times", F.col("tuning").alias("ratio"))
    threshold = best_threshold(decided) if all(trained) else -1e9
    scores = scores.select(F.col("url").alias("_url"), F.col("ratio").alias("_ratio"))
    judged = judged.drop("ratio").join(scores, F.col("url").cast("binary") == F.col("_url"), "left").withColumn("ratio", F.coalesce("_ratio", F.lit(0.0))).drop("_url", "_ratio")
    verdict = F.when(F.coalesce(allowed, F.col("ratio") >= threshold), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict)
