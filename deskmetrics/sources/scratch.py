"""Working folders for jobs that write intermediate or output datasets.

Jobs place their files under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint folder), so every
executor sees them and they survive the loss of any one machine. Each call
returns a fresh, never-used folder.

Only a local-mode session, where the one machine is the whole cluster, may run
without that setting: it then gets one new folder in the machine's temporary
space per application. Any other session without the setting fails.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (see the module notes for local mode)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.master.startswith("local"):
        app = context.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="deskmetrics-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError("no shared folder configured: set spark.checkpoint.dir on the session")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/deskmetrics/{name}-{uuid.uuid4().hex}"
