"""Durable round state for iterative graph jobs.

Every loop in this library (PageRank rounds, label propagation, message
supersteps, star contraction) writes each round's state as a parquet folder in
the shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
Reading the round back cuts the lineage, so plans stay one round deep, and it
resets the optimizer's size estimates. Round statistics are gathered by an
``Observation`` during the write itself. A job that is stopped and started
again with the same input and parameters finds its committed rounds and
resumes from the last one instead of starting over.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from graphloom import claims
from graphloom.files import (
    file_system,
    folder_names,
    path_exists,
    read_small,
    remove_own_folder,
    write_small,
)

STATE_FOLDER = "graphloom-state"
OUTPUT_FOLDER = "graphloom-output"
OUTPUT_CONF = "graphloom.output.dir"
#: File beside a written table that names what the table was computed from.
SOURCE_FILE = "_source"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Reads ``spark.checkpoint.dir``; falls back to the folder given to
    ``SparkContext.setCheckpointDir``. Raises when neither is set, because a
    machine-local folder would not survive losing an executor on a cluster.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = posixpath.dirname(current.rstrip("/"))
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return base.rstrip("/")


def output_base(spark: SparkSession) -> str:
    """Folder for published tables and reports: ``graphloom.output.dir`` or a
    folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_base(spark)}/{OUTPUT_FOLDER}"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet folder, or None when it does not exist or never committed.

    Existence is asked of the file system first, so a loop's first run does
    not start (and log) a failing read for every folder it looks for.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def fingerprint(*parts: object) -> str:
    """Stable key for a job's input plan and parameters."""
    text = json.dumps([str(p) for p in parts])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _plan_text(df: DataFrame) -> str:
    """The logical plan without the numbers that differ between sessions."""
    spark = df.sparkSession
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields, None)
    spark.conf.set(fields, "100000")
    try:
        return re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
    finally:
        spark.conf.unset(fields) if before is None else spark.conf.set(fields, before)


def plan_key(df: DataFrame) -> str:
    """Identifies what a DataFrame computes and from which input.

    The key of a query over files is made of its logical plan and each file's
    path, size and modification time, so it is the same after a restart and
    another one once the input changes. A table that this library wrote on the
    way counts as what it was computed from (see :func:`write_traced`), so
    writing it anew changes nothing. Data that is not in files (rows handed over
    by the program) is only known within the session.
    """
    spark = df.sparkSession
    plan = _plan_text(df)
    files = sorted(df.inputFiles())
    if not files or re.search(r"LocalRelation|LogicalRDD|LogicalQueryStage", plan):
        return str(df.semanticHash())
    folders = {posixpath.dirname(path) for path in files}
    sources = {folder: read_small(spark, f"{folder}/{SOURCE_FILE}") for folder in folders}
    versions = {source for source in sources.values() if source is not None}
    for path in files:
        if sources[posixpath.dirname(path)] is None:
            fs, hadoop_path = file_system(spark, path)
            status = fs.getFileStatus(hadoop_path)
            versions.add(f"{path} {status.getLen()} {status.getModificationTime()}")
    return fingerprint(plan, sorted(versions))


def write_traced(df: DataFrame, path: str) -> None:
    """Write a parquet table together with the key of its plan.

    Plans that need not give the same rows again, and plans with Python
    functions (whose text does not tell what they do), leave no key.
    """
    known = df._jdf.queryExecution().analyzed().deterministic() and not re.search(
        r"InPandas|InArrow|Python", df._jdf.queryExecution().optimizedPlan().toString()
    )
    source = plan_key(df) if known else None
    df.write.mode("overwrite").parquet(path)
    if source is not None:
        write_small(df.sparkSession, f"{path}/{SOURCE_FILE}", source)


@dataclass
class RoundResult:
    """Final state of a loop plus the statistics of every round."""

    state: DataFrame
    trace: list[dict]
    rounds: int
    resumed_from: int | None = None
    folder: str = ""
    extra: dict = field(default_factory=dict)


class RoundStore:
    """Persists the rounds of one loop under ``<checkpoint>/graphloom-state/<job>/<key>``.

    A run works on an attempt that it has claimed (see :mod:`graphloom.claims`):
    the newest one that stopped part-way and that no other run holds, else a new
    one. So runs at the same time never share an attempt, and a stopped one is
    resumed. Whatever a run writes lies in a folder of its own turn,
    ``attempt=<a>/turn=<t>``: ``round=<k>`` holds each round's rows and
    ``prepared/<name>`` the loop's fixed inputs. A table counts as committed once
    Spark's output commit has left its ``_SUCCESS`` file. ``finished/<a>`` has the
    statistics of a finished attempt, which is never resumed.
    """

    def __init__(self, spark: SparkSession, job: str, key: str):
        self.spark = spark
        self.root = f"{checkpoint_base(spark)}/{STATE_FOLDER}/{job}/{key}"
        finished = set(folder_names(spark, f"{self.root}/finished"))
        attempts = sorted(int(n) for n in folder_names(spark, f"{self.root}/claims"))
        claim = None
        for self.attempt in [a for a in reversed(attempts) if str(a) not in finished]:
            claim = claims.take(spark, f"{self.root}/claims/{self.attempt}")
            if claim is not None:
                break
        self.attempt = self.attempt if claim else max(attempts, default=-1)
        while claim is None:
            self.attempt += 1
            claim = claims.take(spark, f"{self.root}/claims/{self.attempt}")
        self.claim = claim
        self.token = uuid.uuid4().hex[:8]
        self.written = self._committed("round=")
        self.committed = self._committed_rounds()

    def _committed(self, start: str) -> dict[int | str, str]:
        """Paths of the committed tables whose names begin with ``start``, by the
        rest of their names; of several turns the newest one's."""
        found = {}
        folder = f"{self.root}/attempt={self.attempt}"
        for turn in sorted(folder_names(self.spark, folder), key=lambda n: int(n.split("=")[1])):
            parent = f"{folder}/{turn}" if start else f"{folder}/{turn}/prepared"
            for name in folder_names(self.spark, parent):
                if name.startswith(start) and path_exists(self.spark, f"{parent}/{name}/_SUCCESS"):
                    rest = name[len(start):]
                    found[int(rest) if start else rest] = f"{parent}/{name}"
        return found

    def _committed_rounds(self) -> list[int]:
        """Rounds of this attempt still on disk: the newest one and the unbroken
        run of rounds before it."""
        found = self._committed("round=")
        rounds = [max(found)] if found else []
        while rounds and rounds[0] - 1 in found:
            rounds.insert(0, rounds[0] - 1)
        return rounds

    def _own(self, name: str) -> str:
        return f"{self.root}/attempt={self.attempt}/turn={self.claim.turn}/{name}"

    def round_path(self, k: int) -> str:
        """Where round ``k`` is, or where this run will write it."""
        return self.written.get(k, self._own(f"round={k}"))

    def prepared_path(self, name: str) -> str:
        return self._own(f"prepared/{name}")

    def read_round(self, k: int, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.round_path(k))

    def write_round(self, k: int, df: DataFrame, metrics: Mapping[str, Column]) -> dict:
        """Write one round, collecting its statistics in the same pass."""
        obs = Observation(f"round_{self.token}_{k}")
        observed = df.observe(obs, *[c.alias(n) for n, c in metrics.items()])
        self.claim.check()
        path = self._own(f"round={k}")
        observed.write.mode("overwrite").parquet(path)
        self.written[k] = path
        return {n: _plain(v) for n, v in obs.get.items()}

    def restat(self, k: int, metrics: Mapping[str, Column]) -> dict:
        """Statistics of a committed round, recomputed from its rows (used on resume)."""
        row = self.read_round(k).agg(*[c.alias(n) for n, c in metrics.items()]).first()
        return {n: _plain(row[n]) for n in metrics}

    def finish(self, trace: list[dict]) -> None:
        """Record that this attempt finished; a later run starts a new attempt."""
        self.claim.check()
        write_small(self.spark, f"{self.root}/finished/{self.attempt}", json.dumps(trace))


def _plain(v):
    if v is None or isinstance(v, (bool, int, float, str)):
        return v
    return float(v)


def run_rounds(
    spark: SparkSession,
    job: str,
    key: str,
    initial: Callable[[dict], DataFrame],
    step: Callable[[DataFrame, int, dict], DataFrame],
    metrics: Callable[[int], Mapping[str, Column]],
    stop: Callable[[list[dict], int], bool],
    max_rounds: int | None,
    prepare: Mapping[str, Callable[[], DataFrame]] | None = None,
    fail_at_limit: bool = True,
    confirm: Callable[[DataFrame], bool] | None = None,
    keep_rounds: str = "last",
    base: Callable[[list[dict]], int] | None = None,
    keep_prepared: bool = False,
) -> RoundResult:
    """Run ``step`` until ``stop`` holds, one committed parquet round at a time.

    ``prepare`` builds the loop's fixed inputs (for example the edge list); they
    are written once per attempt and every round reads the files. ``initial``
    builds round 0 from them. ``step(state, k, prepared)`` builds round ``k``
    from round ``k - 1``; ``metrics(k)`` names aggregate columns evaluated while
    round ``k`` is written (no extra pass over the data). ``stop(trace, k)``
    decides after each committed round, seeing the statistics of every round so
    far; when given, ``confirm(state)`` must also hold before the loop ends (an
    exact check run only when ``stop`` says yes). Raises when ``max_rounds`` is
    reached without stopping, unless ``fail_at_limit`` is false.

    With ``keep_rounds='last'`` (the default) each round this run wrote is
    deleted once two newer ones have committed, so storage stays at about
    three rounds whatever the round count; a restart then recomputes the
    statistics of the rounds still present (enough for every stop test here).
    ``'all'`` keeps every round, for callers that report the whole trace.

    Rounds may hold only what has changed since an earlier one. ``base(trace)``
    then names that round, which stays on disk and is given to ``step`` and in
    the result's ``extra`` as ``base``.

    With ``keep_prepared`` the fixed inputs stay on disk after the loop, for callers
    whose result needs them; ``extra`` then holds them as ``prepared``.
    """
    store = RoundStore(spark, job, key)
    try:
        return _run(store, initial, step, metrics, stop, max_rounds, prepare or {}, fail_at_limit, confirm, keep_rounds, base, keep_prepared)
    finally:
        store.claim.release()


def _run(store, initial, step, metrics, stop, max_rounds, prepare, fail_at_limit, confirm, keep_rounds, base, keep_prepared) -> RoundResult:
    """The rounds of :func:`run_rounds` on a claimed attempt."""
    spark = store.spark
    trace = [dict(store.restat(k, metrics(k)), round=k) for k in store.committed]
    resumed_from = trace[-1]["round"] if trace else None
    prepared: dict[str, DataFrame] = {}
    own: list[str] = []
    earlier = store._committed("") if trace else {}
    for name, build in prepare.items():
        path = earlier.get(name)
        if path is None:
            path = store.prepared_path(name)
            build().write.mode("overwrite").parquet(path)
            own.append(path)
        prepared[name] = spark.read.parquet(path)
    if not trace:
        stats = store.write_round(0, initial(prepared), metrics(0))
        trace.append(dict(stats, round=0))
    k = trace[-1]["round"]
    removable = set() if trace and resumed_from is not None else {k}
    state = store.read_round(k)
    schema = state.schema
    on = None
    if base is not None:
        on = base(trace)
        prepared["base"] = store.read_round(on, schema)
    while not (stop(trace, k) and (confirm is None or confirm(state))):
        if max_rounds is not None and k >= max_rounds:
            if fail_at_limit:
                raise RuntimeError(f"{store.root}: no convergence after {max_rounds} rounds")
            break
        k += 1
        stats = store.write_round(k, step(state, k, prepared), metrics(k))
        trace.append(dict(stats, round=k))
        state = store.read_round(k, schema)
        removable.add(k)
        if base is not None and base(trace) != on:
            on = base(trace)
            prepared["base"] = store.read_round(on, schema)
        if keep_rounds == "last":
            # round k is committed: what this run wrote before round k - 1 is needed neither
            # by the next step nor by a restart (which restats the last two)
            for old in [r for r in removable if r <= k - 2 and r != on]:
                remove_own_folder(spark, store.round_path(old))
                removable.remove(old)
    store.finish(trace)
    for path in [] if keep_prepared else own:  # only the loop itself reads them
        remove_own_folder(spark, path)
    return RoundResult(
        state=state,
        trace=trace,
        rounds=k,
        resumed_from=resumed_from,
        folder=store.root,
        extra=({} if base is None else {"base": prepared["base"], "base_round": on})
        | ({"prepared": prepared} if keep_prepared else {}),
    )


def run_concurrently(*jobs: Callable[[], object]) -> list:
    """Run independent driver-side job sequences (for example several loops)
    at the same time, so their Spark jobs overlap instead of queueing one
    loop behind another. Returns the results in order; re-raises the first
    failure."""
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and read it back.

    Used where a prepared input (for example the edge list of a loop) is read
    by every round: the loop then starts from files, not from the source plan.
    """
    path = f"{checkpoint_base(spark)}/{STATE_FOLDER}/{job}/tmp-{uuid.uuid4().hex}/{name}"
    write_traced(df, path)
    return spark.read.parquet(path)
