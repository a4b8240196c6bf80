"""The assembly process as a graph: prerequisite edges, their transitive closure,
tasks that can run in parallel, and the critical path.

Precedence is free text; the task IDs before the first "(" are prerequisites
and IDs inside the parentheses are comments. The graph algorithms are
iterative DataFrame joins (one join and one aggregate per step) that run to a
fixpoint; each step's result is checkpointed to the session's checkpoint
folder so the plan does not grow with the number of steps, and the loop ends
on any input because it works on sets of pairs, cycles included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineops.session import checkpoint_root

TASK_TOKEN = r"\bT[0-9]+\b"


def task_prerequisites(task_type: DataFrame) -> DataFrame:
    """Distinct ``(task_id, prerequisite_id)`` edges from the precedence text."""
    head = F.substring_index(F.col("precedence"), "(", 1)
    return (
        task_type.where(F.col("precedence").isNotNull())
        .select("task_id", F.explode(F.regexp_extract_all(head, F.lit(TASK_TOKEN), 0)).alias("prerequisite_id"))
        .distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a step of an iteration in the checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def prerequisite_closure(edges: DataFrame) -> DataFrame:
    """Every ``(task_id, prerequisite_id)`` joined by a directed path, with the fewest edges and cycle flag.

    Paths grow one edge per step by joining the current frontier to the edges;
    a pair already reached is never revisited, so the loop ends after at most
    as many steps as there are tasks.
    """
    e = edges.select(F.col("task_id").alias("mid"), F.col("prerequisite_id").alias("prerequisite_id")).distinct()
    reached = _cut(edges.select("task_id", "prerequisite_id").distinct().withColumn("depth", F.lit(1)))
    frontier = reached
    step = 1
    while True:
        step += 1
        nxt = (
            frontier.select("task_id", F.col("prerequisite_id").alias("mid"))
            .join(e, "mid", "inner")
            .select("task_id", "prerequisite_id")
            .distinct()
            .join(reached.select("task_id", "prerequisite_id"), ["task_id", "prerequisite_id"], "left_anti")
            .withColumn("depth", F.lit(step))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        reached = _cut(reached.unionByName(nxt))
        frontier = nxt
    cyclic = reached.where(F.col("task_id") == F.col("prerequisite_id")).select("task_id", F.lit(True).alias("_cyc"))
    return reached.join(cyclic, "task_id", "left").select(
        "task_id", "prerequisite_id", F.col("depth").cast("int").alias("depth"),
        F.coalesce("_cyc", F.lit(False)).alias("in_cycle"),
    )


def parallel_tasks(task_type: DataFrame, closure: DataFrame) -> DataFrame:
    """Unordered pairs of different tasks where neither is a prerequisite of the other.

    Each task is joined to the tasks whose IDs sort after its own; the closure
    is then removed in both directions with anti-joins.
    """
    ids = task_type.select("task_id").where(F.col("task_id").isNotNull()).distinct()
    pairs = ids.select(F.col("task_id").alias("task_a")).join(
        ids.select(F.col("task_id").alias("task_b")), F.col("task_a") < F.col("task_b"))
    fwd = closure.select(F.col("task_id").alias("task_a"), F.col("prerequisite_id").alias("task_b"))
    bwd = closure.select(F.col("prerequisite_id").alias("task_a"), F.col("task_id").alias("task_b"))
    return pairs.join(fwd, ["task_a", "task_b"], "left_anti").join(bwd, ["task_a", "task_b"], "left_anti")


def critical_path(task_type: DataFrame, baselines: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Earliest start and finish of each task, and whether it lies on a critical chain.

    Durations are baseline minutes (0 without one); prerequisites outside the
    task table are ignored; tasks on or downstream of a cycle get NULL times.
    The forward pass relaxes earliest starts until nothing changes; the
    backward pass does the same for latest finishes, and a task is critical
    when its earliest and latest starts agree.
    """
    tasks = task_type.select("task_id").where(F.col("task_id").isNotNull()).distinct().join(
        baselines.select("task_id", "baseline_min"), "task_id", "left"
    ).select("task_id", F.coalesce("baseline_min", F.lit(0)).cast("long").alias("dur"))
    known = tasks.select(F.col("task_id").alias("prerequisite_id"))
    e = edges.join(known, "prerequisite_id", "left_semi").join(tasks.select("task_id"), "task_id", "left_semi")
    cyc = closure.where("in_cycle").select("task_id").distinct()
    tainted = cyc.unionByName(
        closure.join(cyc.select(F.col("task_id").alias("prerequisite_id")), "prerequisite_id", "left_semi").select("task_id")
    ).distinct()
    dag_tasks = _cut(tasks.join(tainted, "task_id", "left_anti"))
    dag_edges = _cut(e.join(tainted, "task_id", "left_anti").join(
        tainted.select(F.col("task_id").alias("prerequisite_id")), "prerequisite_id", "left_anti"))

    es = _cut(dag_tasks.select("task_id", "dur", F.lit(0).cast("long").alias("es")))
    while True:
        pred = dag_edges.join(es.select(F.col("task_id").alias("prerequisite_id"), (F.col("es") + F.col("dur")).alias("ef")),
                              "prerequisite_id").groupBy("task_id").agg(F.max("ef").alias("need"))
        nxt = _cut(es.join(pred, "task_id", "left").select("task_id", "dur", F.greatest("es", F.coalesce("need", F.lit(0))).alias("es")))
        changed = nxt.join(es, ["task_id", "es"], "left_anti")
        if changed.isEmpty():
            break
        es = nxt
    es = es.withColumn("ef", F.col("es") + F.col("dur"))
    makespan = es.agg(F.max("ef")).scalar()

    lf = _cut(es.select("task_id", "dur", "es", "ef", makespan.alias("lf")))
    while True:
        succ = dag_edges.join(lf.select("task_id", (F.col("lf") - F.col("dur")).alias("ls")), "task_id").groupBy(
            "prerequisite_id").agg(F.min("ls").alias("bound")).withColumnRenamed("prerequisite_id", "task_id")
        nxt = _cut(lf.join(succ, "task_id", "left").select(
            "task_id", "dur", "es", "ef", F.least("lf", F.coalesce("bound", F.col("lf"))).alias("lf")))
        changed = nxt.join(lf, ["task_id", "lf"], "left_anti")
        if changed.isEmpty():
            break
        lf = nxt
    timed = lf.select("task_id", "es", "ef", (F.col("lf") == F.col("ef")).alias("crit"))
    return tasks.join(timed, "task_id", "left").select(
        "task_id", F.col("dur").cast("int").alias("duration_min"),
        F.col("es").cast("int").alias("earliest_start_min"),
        F.col("ef").cast("int").alias("earliest_finish_min"),
        F.coalesce("crit", F.lit(False)).alias("on_critical_path"),
    )
