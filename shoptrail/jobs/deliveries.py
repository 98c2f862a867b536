"""Deduplicate incoming log files and resolve the names they are loaded under.

A file with the same base name and content as a known file is a duplicate and is skipped. Any other
file is loaded under its base name or, if that collides with a different file, under its path
relative to the input directory. The run fails if the names still collide.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Row


class ConflictingFilesError(ValueError):
    """Two different log files resolve to the same name, or a file changed after it was loaded."""


def resolve_file_names(
    incoming_files: Sequence[Row],
    digests: Mapping[int, tuple[int, int]],
    loaded_files: Sequence[Row],
    input_dir: str,
) -> list[dict]:
    """Add ``digest``, ``file_name`` and ``is_copy`` to each incoming file or segment.

    ``digests`` maps the id of each non-empty file to its line count and checksum. ``loaded_files``
    lists the log files from earlier runs that share a base name with an incoming file.
    """
    segments = defaultdict(dict)
    for file in incoming_files:
        if digest := digests.get(file.file_id):
            segments[file.base_name, file.folder][
                file.first_line, digest
            ] = file.file_id
    file_digests = {
        source: "-".join(
            str(sum(values)) for values in zip(*(digest for _, digest in file_segments))
        )
        for source, file_segments in sorted(segments.items())
    }

    names = {(file.base_name, file.digest): file.file_name for file in loaded_files}
    paths = {file.file_name: f"{file.folder}/{file.base_name}" for file in loaded_files}
    loaded_paths = set(paths.values())
    distinct_files = set(names) | {
        (base_name, digest) for (base_name, _), digest in file_digests.items()
    }
    name_counts = Counter(base_name for base_name, _ in distinct_files)

    original_ids = set()
    for (base_name, folder), digest in file_digests.items():
        if (base_name, digest) in names:
            continue
        path = f"{folder}/{base_name}"
        name = (
            base_name
            if name_counts[base_name] == 1
            else path.removeprefix(f"{input_dir}/")
        )
        if path in loaded_paths:
            raise ConflictingFilesError(f"{path} has changed since it was loaded")
        if name in paths:
            raise ConflictingFilesError(
                f"{paths[name]} and {path} differ, but are both {name}"
            )
        names[base_name, digest], paths[name] = name, path
        original_ids.update(segments[base_name, folder].values())

    def resolve_file(file: Row) -> dict:
        digest = file_digests.get((file.base_name, file.folder))
        name = names.get((file.base_name, digest))
        is_copy = file.file_id not in original_ids
        return file.asDict() | {"digest": digest, "file_name": name, "is_copy": is_copy}

    return [resolve_file(file) for file in incoming_files]
