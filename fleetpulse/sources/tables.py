"""Locating the stored tables under a root folder."""

from __future__ import annotations

import posixpath


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")
