"""Guarded appends and versioned snapshot publishing."""

from gasledger.sinks.publish import (
    append_new,
    is_folder,
    path_exists,
    publish_version,
    published_versions,
    read_published,
)

__all__ = ["append_new", "is_folder", "path_exists", "publish_version", "published_versions",
           "read_published"]
