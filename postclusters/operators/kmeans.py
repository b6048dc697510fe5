"""Integer k-means over question points.

The model is a small set of centroids ``(centroid_id, cx, cy)``: K per
language, so at most K times the number of languages rows. Points are the
potentially huge part. The rules:

* distance is the *squared* Euclidean distance, in exact integers; ties go
  to the lowest ``centroid_id``;
* clusters are keyed by centroid *value*: equal centroids share one cluster,
  get the same update and never separate;
* a cluster moves to the truncated integer mean of its points; a centroid
  value that wins no point stays where it is;
* a fit stops after the first pass whose summed squared move over all
  centroid rows (equal ones each counted) is below ``eta``, or at the pass
  cap; at least one pass runs.

Execution: points are first collapsed to distinct ``(x, y, w)``, so a pass
costs one aggregation over a table bounded by the distinct scores, not by
the number of questions. The centroids travel inside the plan as a constant
map from model and x to candidate centroids, and each point picks its
nearest candidate with ``array_min``, evaluated in place with no join and
no shuffle; a fit pass is one SQL statement over the points. When every
centroid sits on a language's x and all scores span less than the language
spread, no centroid of another language can be nearest, so each point only
searches the K centroids of its own language.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

import pyarrow as pa
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postclusters.config import ClusterConfig
from postclusters.session import broadcast_if_small, materialize

CENTROID_SCHEMA = T.StructType([
    T.StructField("centroid_id", T.LongType(), False),
    T.StructField("cx", T.LongType(), False),
    T.StructField("cy", T.LongType(), False),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType(), False),
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("centroid_id", T.LongType(), False),
    T.StructField("cx", T.LongType(), False),
    T.StructField("cy", T.LongType(), False),
    T.StructField("new_cx", T.LongType(), False),
    T.StructField("new_cy", T.LongType(), False),
    T.StructField("move", T.LongType(), False),
])

SAVE_SECONDS = 10  # at most some more than these are lost when a fit stops

Centroid = tuple[int, int, int]


def collect_centroids(centroids: DataFrame) -> list[Centroid]:
    """Bring a centroid set, which is a model, to the driver, sorted by id."""
    rows = centroids.select("centroid_id", "cx", "cy").collect()
    if not rows:
        raise ValueError("the centroid set is empty")
    return sorted((int(r[0]), int(r[1]), int(r[2])) for r in rows)


def within_language(centroids: Sequence[Centroid], point_stats: dict, lang_spread: int) -> bool:
    """Whether a point's nearest centroid must lie on its own x.

    ``point_stats`` holds the distinct x values of the points and the range of
    their y. True when every centroid lies on one of those x values, every
    such x has a centroid, and the y values of points and centroids together
    span less than ``lang_spread``: then any centroid on another x is at least
    ``lang_spread`` away while one on the point's own x is closer.
    """
    xs = point_stats["xs"]
    if xs is None:
        return False
    cxs = {cx for _, cx, _ in centroids}
    if not cxs <= xs or not xs <= cxs:
        return False
    lo = min(point_stats["y_min"], min(cy for _, _, cy in centroids))
    hi = max(point_stats["y_max"], max(cy for _, _, cy in centroids))
    return hi - lo < lang_spread


def point_stats(points: DataFrame, max_x_values: int) -> dict:
    """Distinct x values (None if there are more than ``max_x_values``) and the range of y."""
    per_x = points.groupBy("x").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    rows = per_x.limit(max_x_values + 1).collect()
    if not rows:
        return {"xs": set(), "y_min": 0, "y_max": 0}
    if len(rows) > max_x_values:
        return {"xs": None, "y_min": None, "y_max": None}
    return {
        "xs": {int(r["x"]) for r in rows},
        "y_min": min(int(r["lo"]) for r in rows),
        "y_max": max(int(r["hi"]) for r in rows),
    }


def _nearest_sql(candidates: str, x: str, y: str) -> str:
    d2 = f"(`{x}` - c.cx) * (`{x}` - c.cx) + (`{y}` - c.cy) * (`{y}` - c.cy)"
    return (
        f"array_min(transform({candidates}, c -> named_struct("
        f"'d2', {d2}, 'centroid_id', c.centroid_id, 'cx', c.cx, 'cy', c.cy)))"
    )


CANDIDATES_TYPE = "map<string, array<struct<centroid_id:bigint,cx:bigint,cy:bigint>>>"

Model = tuple[tuple, Sequence[Centroid]]


def _candidate_json(models: Sequence[Model], stats: dict, lang_spread: int) -> tuple[str, list[tuple[str, bool]]]:
    entries: dict[str, list[dict]] = {}
    keys: list[tuple[str, bool]] = []
    for i, (_, cents) in enumerate(models):
        cands = sorted((int(a), int(b), int(c)) for a, b, c in cents)
        by_x = within_language(cands, stats, lang_spread)
        # Equal centroids are one cluster; the lowest id stands for them all.
        lowest: dict[tuple[int, int], int] = {}
        for cid, cx, cy in cands:
            lowest.setdefault((cx, cy), cid)
        for (cx, cy), cid in sorted(lowest.items(), key=lambda item: item[1]):
            slot = f"{i}:{cx}" if by_x else f"{i}:*"
            entries.setdefault(slot, []).append({"centroid_id": cid, "cx": cx, "cy": cy})
        keys.append((str(i), by_x))
    return json.dumps(entries, separators=(",", ":")), keys


def candidate_lookup(models: Sequence[Model], stats: dict, lang_spread: int) -> tuple[Column, list[tuple[str, bool]]]:
    """The centroids each point must search, as one constant map, and each model's lookup key.

    Keys are ``'<model>:<x>'`` for a model whose centroids allow the
    within-language search (only that x's centroids are listed) and
    ``'<model>:*'`` for one that needs the full search. The map is passed
    as a single JSON text that Spark folds into a literal while planning,
    each distinct centroid value once, under its lowest id, so the
    centroids ride inside the plan with no extra job, and its size is
    bounded by the models times their centroids.
    """
    text, keys = _candidate_json(models, stats, lang_spread)
    return F.from_json(F.lit(text), CANDIDATES_TYPE), keys


def _models_sql(models: Sequence[Model], key_fields: Sequence[tuple[str, str]], model_keys) -> str:
    return "array(" + ",".join(
        "named_struct(" + ",".join(
            [f"'{n}', cast({_sql_literal(v)} as {t})" for (n, t), v in zip(key_fields, key)]
            + [f"'_mk', '{mk}'", f"'_by_x', {str(by_x).lower()}"]
        ) + ")"
        for (key, _), (mk, by_x) in zip(models, model_keys)
    ) + ")"


def pass_sums_sql(view: str, models: Sequence[Model], stats: dict, lang_spread: int) -> str:
    """One fit pass for several K as a single SQL text over the weighted points in ``view``.

    Assigns every point under every model and sums each cluster:
    ``k, cx, cy, sx, sy, n``. Being one statement, the whole pass is planned
    from one call.
    """
    text, model_keys = _candidate_json(models, stats, lang_spread)
    slot = "concat(m._mk, ':', if(m._by_x, cast(x as string), '*'))"
    lookup = f"element_at(from_json('{text}', '{CANDIDATES_TYPE}'), {slot})"
    exact = "decimal(38,0)"
    labelled = (
        f"select m.k as k, x, y, w, {_nearest_sql(lookup, 'x', 'y')} as nearest from `{view}` "
        f"lateral view explode({_models_sql(models, [('k', 'int')], model_keys)}) models as m"
    )
    return (
        f"select k, nearest.cx as cx, nearest.cy as cy, "
        f"sum(cast(x as {exact}) * cast(w as {exact})) as sx, "
        f"sum(cast(y as {exact}) * cast(w as {exact})) as sy, "
        f"sum(cast(w as {exact})) as n "
        f"from ({labelled}) labelled group by k, nearest.cx, nearest.cy"
    )


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def assign_models(points: DataFrame, models: Sequence[Model], key_fields: Sequence[tuple[str, str]],
                  config: ClusterConfig, stats: dict | None = None) -> DataFrame:
    """Label every row of ``points`` under every model: adds ``<keys>, centroid_id, cx, cy, d2``.

    Each point looks up its candidate centroids for each model and keeps the
    nearest with ``array_min``, all inside one projection: the points are
    neither joined nor shuffled.
    """
    if stats is None:
        stats = point_stats(points, len(config.languages))
    keys = [n for n, _ in key_fields]
    lookup, model_keys = candidate_lookup(models, stats, config.lang_spread)
    per_model = F.expr(_models_sql(models, key_fields, model_keys))
    slot = F.concat(
        F.col("_m._mk"), F.lit(":"),
        F.when(F.col("_m._by_x"), F.col("x").cast("string")).otherwise(F.lit("*")),
    )
    labelled = (
        points.select(*points.columns, F.explode(per_model).alias("_m"))
        .select(*points.columns, *[F.col(f"_m.{n}").alias(n) for n in keys],
                F.element_at(lookup, slot).alias("_cands"))
        .select(*points.columns, *keys, F.expr(_nearest_sql("_cands", "x", "y")).alias("_n"))
    )
    return labelled.select(*points.columns, *keys, "_n.centroid_id", "_n.cx", "_n.cy", "_n.d2")


def assign(points: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig,
           stats: dict | None = None) -> DataFrame:
    """Add ``centroid_id, cx, cy, d2`` of the nearest centroid to every row of ``points``."""
    return assign_models(points, [((), centroids)], [], config, stats)


def assign_clusters(vectors: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig,
                    points: DataFrame | None = None) -> DataFrame:
    """Label every vector with its nearest centroid: ``question_id, x, y, centroid_id, cx, cy, d2``.

    Centroids are searched once per distinct point, and each vector looks up
    its point's label, so the work per vector doesn't grow with K. ``points``
    holds the distinct ``x, y`` where they are known; otherwise the vectors are
    stored first, as they are then read twice.
    """
    vectors = vectors.select("question_id", "x", "y")
    if points is None:
        vectors = materialize(vectors)
        points = vectors.select("x", "y").distinct()
    labels = broadcast_if_small(assign(points.select("x", "y"), centroids, config))
    return vectors.join(labels, ["x", "y"]).select("question_id", "x", "y", "centroid_id", "cx", "cy", "d2")


def _cluster_sums(assigned: DataFrame, keys: list[str]) -> DataFrame:
    exact = T.DecimalType(38, 0)
    w = F.col("w").cast(exact)
    return assigned.groupBy(*keys).agg(
        F.sum(F.col("x").cast(exact) * w).alias("sx"),
        F.sum(F.col("y").cast(exact) * w).alias("sy"),
        F.sum(w).alias("n"),
    )


def _step(centroid_table: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Join cluster sums back to every centroid row by value and move it."""
    moved = centroid_table.join(sums, keys, "left")
    new_cx = F.coalesce(F.expr("sx div n"), F.col("cx")).cast("long")
    new_cy = F.coalesce(F.expr("sy div n"), F.col("cy")).cast("long")
    return moved.select(
        *[c for c in centroid_table.columns],
        new_cx.alias("new_cx"),
        new_cy.alias("new_cy"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_points"),
    )


def update_centroids(points: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig) -> DataFrame:
    """One k-means step: ``centroid_id, cx, cy, new_cx, new_cy, n_points`` per centroid row.

    ``points`` are weighted points ``x, y, w``.
    """
    spark = points.sparkSession
    assigned = assign(points.select("x", "y", "w"), centroids, config)
    sums = _cluster_sums(assigned, ["cx", "cy"])
    table = spark.createDataFrame(list(centroids), CENTROID_SCHEMA)
    return _step(table, sums, ["cx", "cy"])


def move_expr() -> Column:
    dx = F.col("new_cx") - F.col("cx")
    dy = F.col("new_cy") - F.col("cy")
    return dx * dx + dy * dy


def centroid_shift(step: DataFrame, eta: float) -> DataFrame:
    """One row ``shift, eta, converged`` from a step's old and new centroids."""
    return step.agg(F.sum(move_expr().cast(T.DecimalType(38, 0))).cast("double").alias("shift")).select(
        F.coalesce(F.col("shift"), F.lit(0.0)).alias("shift"),
        F.lit(float(eta)).alias("eta"),
        (F.coalesce(F.col("shift"), F.lit(0.0)) < F.lit(float(eta))).alias("converged"),
    )


def clustering_sse(points: DataFrame, centroids: Sequence[Centroid], config: ClusterConfig) -> DataFrame:
    """One row ``sse``: summed squared distance of every vector to its nearest centroid, 0 if none."""
    assigned = assign(points.select("x", "y", "w"), centroids, config)
    total = F.sum(F.col("d2").cast(T.DecimalType(38, 0)) * F.col("w"))
    return assigned.agg(F.coalesce(total, F.lit(0)).cast("double").alias("sse"))


# ---------------------------------------------------------------------------
# Fitting: a driver loop of one aggregation per pass, for one or many K.


@dataclass
class FitState:
    """The state of one K's fit, bounded by K times the number of languages."""

    k: int
    cap: int
    centroids: list[Centroid]
    passes: int = 0
    last_shift: float | None = None
    done: bool = False
    history: list[tuple] = field(default_factory=list)

    @property
    def stop_reason(self) -> str | None:
        if not self.done:
            return None
        return "converged" if self.last_shift is not None and self.last_shift < self._eta else "max_iterations"

    _eta: float = 20.0


@dataclass
class FitResult:
    """Final centroids, trace and pass counts of one or many fits."""

    states: dict[int, FitState]
    eta: float

    def centroids(self, k: int) -> list[Centroid]:
        return self.states[k].centroids

    def centroids_at(self, k: int, cap: int) -> list[Centroid]:
        """The centroids the same fit would return under a smaller pass cap."""
        state = self.states[k]
        if cap >= state.passes:
            return state.centroids
        rows = [h for h in state.history if h[1] == cap]
        return sorted((cid, ncx, ncy) for _, _, cid, _, _, ncx, ncy, _ in rows)

    def passes_at(self, k: int, cap: int) -> int:
        return min(cap, self.states[k].passes)

    def shift_at(self, k: int, cap: int) -> float:
        state = self.states[k]
        p = self.passes_at(k, cap)
        return float(sum(h[7] for h in state.history if h[1] == p))


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def fit_many(points: DataFrame, seeds: dict[int, list[Centroid]], config: ClusterConfig,
             caps: dict[int, int] | None = None, state_dir: str | None = None) -> FitResult:
    """Fit every K of ``seeds`` together over weighted points ``x, y, w``.

    The keys of ``seeds`` only name the fits, so fits of one K from several
    seed draws can run together as well.

    Each pass runs one Spark aggregation that assigns every point once per
    unfinished K and sums the clusters of all of them; each K then stops on
    its own rule, so the result for one K equals fitting it alone. With
    ``state_dir`` every finished pass is written there, and a rerun over the
    same points, seeds and rules resumes from the last complete pass with the
    same result. Runs that differ in any of these don't see each other's passes.
    """
    spark = points.sparkSession
    caps = caps or {}
    stats = point_stats(points, len(config.languages))
    states: dict[int, FitState] = {}
    for k, cents in seeds.items():
        cents = sorted(cents)
        states[k] = FitState(k=k, cap=caps.get(k, config.max_iterations), centroids=cents, _eta=config.eta)
    if state_dir is not None:
        state_dir = f"{state_dir}/{_fit_digest(points, states, config)}"
        _resume(spark, state_dir, states, config.eta)

    view = f"fit_points_{uuid.uuid4().hex}"
    points.select("x", "y", "w").createOrReplaceTempView(view)
    writer = PassWriter(spark, state_dir) if state_dir is not None else None
    try:
        _run_passes(spark, view, states, stats, config, writer and writer.save)
    finally:
        spark.catalog.dropTempView(view)
        if writer:
            writer.close()
    return FitResult(states=states, eta=config.eta)


def _run_passes(spark: SparkSession, view: str, states: dict[int, FitState], stats: dict,
                config: ClusterConfig, save: Callable[[list[tuple]], None] | None) -> None:
    while True:
        active = [s for s in states.values() if not s.done]
        if not active:
            break
        models = [((s.k,), s.centroids) for s in active]
        rows = spark.sql(pass_sums_sql(view, models, stats, config.lang_spread)).collect()
        sums: dict[int, dict[tuple[int, int], tuple[int, int, int]]] = {}
        for r in rows:
            sums.setdefault(int(r["k"]), {})[(int(r["cx"]), int(r["cy"]))] = (int(r["sx"]), int(r["sy"]), int(r["n"]))
        written = []
        for s in active:
            cluster = sums.get(s.k, {})
            new_cents, trace, shift = [], [], 0
            it = s.passes + 1
            for cid, cx, cy in s.centroids:
                if (cx, cy) in cluster:
                    sx, sy, n = cluster[(cx, cy)]
                    ncx, ncy = _trunc_div(sx, n), _trunc_div(sy, n)
                else:
                    ncx, ncy = cx, cy
                move = (ncx - cx) ** 2 + (ncy - cy) ** 2
                shift += move
                new_cents.append((cid, ncx, ncy))
                trace.append((s.k, it, cid, cx, cy, ncx, ncy, move))
            s.history.extend(trace)
            written.extend(trace)
            s.centroids = new_cents
            s.passes = it
            s.last_shift = float(shift)
            if shift < config.eta or it >= s.cap:
                s.done = True
        if save is not None:
            save(written)


def _history_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Trace rows as a DataFrame, handed over as one Arrow table."""
    columns = list(zip(*rows)) if rows else [[] for _ in HISTORY_SCHEMA.fields]
    table = pa.table({f.name: pa.array(col, type=pa.int32() if f.dataType == T.IntegerType() else pa.int64())
                      for f, col in zip(HISTORY_SCHEMA.fields, columns)})
    return spark.createDataFrame(table)


class PassWriter:
    """Writes finished passes in the background, those of some seconds together.

    A write takes about as long as a quick pass, so one write per pass would
    slow the fit down. Passes lost in a stop are computed again on resuming,
    with the same result.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.thread = ThreadPoolExecutor(max_workers=1)
        self.waiting: list[tuple] = []
        self.job: Future | None = None
        self.began = time.monotonic()

    def save(self, rows: list[tuple]) -> None:
        self.waiting += rows
        if time.monotonic() - self.began > SAVE_SECONDS and (self.job is None or self.job.done()):
            self.write()

    def write(self) -> None:
        """Write what waits into a folder named after its last pass; Spark publishes it once it is complete."""
        if self.job:
            self.job.result()
        if rows := self.waiting:
            path = f"{self.state_dir}/pass={rows[-1][1]:05d}"
            self.waiting, self.began = [], time.monotonic()
            self.job = self.thread.submit(lambda: _history_table(self.spark, rows).write.mode("overwrite").parquet(path))

    def close(self) -> None:
        """Write the rest and wait for it, also when the fit has failed."""
        self.write()
        if self.job:
            self.job.result()
        self.thread.shutdown()


def _fit_digest(points: DataFrame, states: dict[int, FitState], config: ClusterConfig) -> str:
    """Names a fit by everything that decides its passes: points, seeds and stop rule.

    The pass cap is not part of it: a fit under a smaller cap is the beginning of the same fit.
    """
    rows, total = points.select(F.xxhash64("x", "y", "w").cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    rules = [(k, s.centroids) for k, s in sorted(states.items())]
    return hashlib.sha256(repr((rows, total, rules, config.eta, config.lang_spread)).encode()).hexdigest()[:24]


def _resume(spark: SparkSession, state_dir: str, states: dict[int, FitState], eta: float) -> None:
    """Bring all K to the last pass that an earlier run of this fit wrote completely.

    A pass counts only if every K that was still running has a row for each of
    its centroids, starting from the values of the pass before.
    """
    try:
        saved = spark.read.schema(HISTORY_SCHEMA).parquet(state_dir)
    except AnalysisException:
        return
    passes: dict[tuple[int, int], set[tuple]] = {}
    for r in saved.select(*HISTORY_SCHEMA.fieldNames()).collect():
        passes.setdefault((int(r[0]), int(r[1])), set()).add(tuple(int(v) for v in r))
    while running := [s for s in states.values() if not s.done]:
        found = {s.k: sorted(passes.get((s.k, s.passes + 1), [])) for s in running}
        if any([h[2:5] for h in found[s.k]] != s.centroids for s in running):
            return
        for s in running:
            s.history.extend(found[s.k])
            s.passes += 1
            s.centroids = [(h[2], h[5], h[6]) for h in found[s.k]]
            s.last_shift = float(sum(h[7] for h in found[s.k]))
            s.done = s.last_shift < eta or s.passes >= s.cap


def fit_kmeans(points: DataFrame, seeds: Iterable[Centroid], config: ClusterConfig,
               cap: int | None = None, state_dir: str | None = None) -> FitResult:
    """Fit one K from the given starting centroids."""
    result = fit_many(points, {config.k: list(seeds)}, config,
                      caps={config.k: cap or config.max_iterations}, state_dir=state_dir)
    return result


def centroids_frame(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """A centroid list as a DataFrame ``centroid_id, cx, cy``."""
    return spark.createDataFrame(list(centroids), CENTROID_SCHEMA)


def history_frame(spark: SparkSession, result: FitResult, ks: Sequence[int] | None = None) -> DataFrame:
    """The trace of the fits of ``ks`` (all by default): one row per K, pass and centroid.

    ``k, iteration, centroid_id, cx, cy, new_cx, new_cy, move, total_shift,
    eta, stop_reason``; the stop reason is set on each fit's last pass only.
    The trace is bounded by the pass cap times the centroids, and is handed
    to Spark as one Arrow table.
    """
    states = [s for s in result.states.values() if ks is None or s.k in ks]
    trace = _history_table(spark, [h for s in states for h in s.history])
    last = spark.createDataFrame(
        [(s.k, s.passes, s.stop_reason) for s in states],
        "k int, iteration int, stop_reason string",
    )
    per_pass = Window.partitionBy("k", "iteration")
    return (
        trace.withColumn("total_shift", F.sum("move").over(per_pass).cast("double"))
        .withColumn("eta", F.lit(float(result.eta)))
        .join(F.broadcast(last), ["k", "iteration"], "left")
        .select("k", "iteration", "centroid_id", "cx", "cy", "new_cx", "new_cy", "move",
                "total_shift", "eta", "stop_reason")
    )
