"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that must materialise an intermediate result (exact global ranking,
streaming outputs, merged tables) write under the folder the cluster names
in ``spark.checkpoint.dir``, which must be visible to every executor. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="storeledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/storeledger/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions with the tasks that use them, so
    executors need no copy of this package. For self-contained helper modules
    (NumPy/pandas code only)."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    The result survives executor loss and is read back identically by every
    later action, which exact ranking relies on.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application.

    Spark copies the archive to each executor itself, so it need not be installed
    there, and modules keep their caches between the tasks of a Python worker.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="storeledger-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
