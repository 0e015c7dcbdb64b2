"""Where jobs keep the tables and state they create.

Jobs write only below the shared folder that the cluster names in ``spark.checkpoint.dir``.
A local session with no such setting (a laptop, a unit test) gets a fresh folder of its own;
on a cluster the setting must exist, because executors on other hosts could not see a
machine-local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def active_session(spark: SparkSession | None = None) -> SparkSession:
    """Return ``spark`` or the active session; raise when there is none."""
    session = spark if spark is not None else SparkSession.getActiveSession()
    if session is None:
        raise RuntimeError("no active SparkSession: create one or pass it in")
    return session


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state, read from ``spark.checkpoint.dir``.

    Falls back to a new temporary folder only for a local-mode session where the setting is
    unset, and registers it as the checkpoint folder so ``DataFrame.checkpoint`` uses it too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or _conf_or_none(spark, CHECKPOINT_CONF)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs on a cluster need a shared folder for their state"
        )
    folder = tempfile.mkdtemp(prefix="wagerkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def _conf_or_none(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def run_id() -> str:
    """A short unique token used to name staging tables, versions and per-run folders."""
    return uuid.uuid4().hex[:12]


_IDENT = re.compile(r"[^0-9A-Za-z_]")


def safe_name(text: str) -> str:
    """Lower-case ``text`` and replace anything but letters, digits and ``_`` by ``_``."""
    return _IDENT.sub("_", text).lower()


def quote_ident(name: str) -> str:
    """Quote one identifier part with backticks, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def quote_name(qualified: str) -> str:
    """Quote every part of a dotted table name."""
    return ".".join(quote_ident(part) for part in qualified.split("."))
