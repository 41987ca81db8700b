"""Run one job over a folder of tables and write its result as Parquet.

    python -m tubelake <job> <tables-folder> <output-folder>
    python -m tubelake --list
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from tubelake import jobs


def available() -> dict:
    return {n: f for n, f in vars(jobs).items()
            if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")}


def summary(name: str, job) -> str:
    """First docstring line of the job, else of the plan function it is named after."""
    doc = inspect.getdoc(job)
    if not doc:
        for module in vars(jobs).values():
            plan = getattr(module, name, None) if inspect.ismodule(module) else None
            if inspect.isfunction(plan) and inspect.getdoc(plan):
                doc = inspect.getdoc(plan)
                break
    return (doc or "").splitlines()[0] if doc else ""


def main(argv: list[str]) -> int:
    found = available()
    if argv[:1] == ["--list"]:
        width = max(map(len, found))
        print("\n".join(f"{n:<{width}}  {summary(n, found[n])}" for n in sorted(found)))
        return 0
    if len(argv) != 3 or argv[0] not in found:
        print(__doc__)
        return 2
    name, root, out = argv
    spark = SparkSession.builder.appName(f"tubelake-{name}").getOrCreate()
    found[name](spark, root).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
