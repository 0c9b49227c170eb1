"""File operations that run inside Spark tasks, over Arrow batches of paths.

Tasks may be retried, so every operation is idempotent: files are written to a hidden temporary path
and then renamed, and a move with a missing source succeeds if its destination exists. Only files
are renamed, since object stores cannot rename folders. This module is pickled by value and shipped
to the executors, so it must not import from its own package.
"""

import csv
import hashlib
import io
import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# A multi-part export is complete once its folder contains this marker.
SUCCESS_MARKER = "_SUCCESS"

# An old export's success marker is renamed to this while its part files are being moved out.
_SUPERSEDED_MARKER = "_SUPERSEDED"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 256
_filesystem_cache: dict[str, fs.FileSystem] = {}


def for_each_row(
    operation: Callable[..., Iterable[tuple]], schema: pa.Schema, batches: Batches
) -> Batches:
    """Call ``operation`` with the values of each row and yield its output as Arrow batches."""
    results = (result for row in _iter_rows(batches) for result in operation(*row))
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def write_files(root: str, batches: Batches) -> Batches:
    """Write a file per (path, content, source) row, copying from the source URI if it is set."""

    def write_file(path: str, content: bytes | None, source: str | None) -> None:
        with new_file(*_resolve_store_path(root, path)) as output_stream:
            if source is None:
                output_stream.write(content)
            else:
                with _open_input_stream(*resolve_uri(source)) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)

    for batch in batches:
        requests = batch.select(["path", "content", "source"])
        errors = [
            _capture_error(write_file, *request) for request in _iter_rows([requests])
        ]
        result_batch = batch.drop_columns(["content", "source"])
        yield result_batch.append_column("error", pa.array(errors, pa.string()))


def write_lines(root: str, batches: Batches) -> Batches:
    """Stream (path, line) rows, sorted by path, into one file per path and yield any failures."""

    def write_file(path: str, lines: Iterable[tuple]) -> None:
        with new_file(*_resolve_store_path(root, path)) as output_stream:
            text_stream = io.TextIOWrapper(output_stream, encoding="utf-8", newline="")
            text_stream.writelines(f"{line}\n" for _, line in lines)
            text_stream.detach()

    for path, lines in groupby(_iter_rows(batches), key=itemgetter(0)):
        if error := _capture_error(write_file, path, lines):
            yield pa.record_batch({"path": [path], "error": [error]})


def list_parts(root: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield (path, file) for a single-file export, or for each part of a complete folder export."""
    if not _is_safe_path(path):
        return
    system, export_path = _resolve_store_path(root, path)
    if _is_file(system, export_path):
        yield path, path
    elif _is_file(system, f"{export_path}/{SUCCESS_MARKER}"):
        part_names = (
            name
            for name in _list_file_names(system, export_path)
            if not _is_hidden(name)
        )
        yield from ((path, f"{path}/{name}") for name in part_names)


def list_hidden_csv_files(uri: str) -> Iterator[tuple[str]]:
    """Yield the CSV files under ``uri`` that Spark skips due to a hidden file or folder name."""
    system, folder = resolve_uri(uri)
    if system.get_file_info(folder).type == fs.FileType.Directory:
        for entry in system.get_file_info(fs.FileSelector(folder, recursive=True)):
            relative_path = entry.path[len(folder) :].lstrip("/")
            is_csv = entry.is_file and relative_path.lower().removesuffix(
                ".gz"
            ).endswith(".csv")
            if is_csv and any(map(_is_hidden, relative_path.split("/"))):
                yield (relative_path,)


def read_lines(root: str, path: str, file: str) -> Iterator[tuple[str, str, int, str]]:
    """Yield (path, file, line_no, line) for each line of ``file``, splitting on line feeds only."""
    with _wrap_text_stream(
        _open_input_stream(*_resolve_store_path(root, file)), newline="\n"
    ) as text_stream:
        for line_no, line in enumerate(text_stream, 1):
            yield path, file, line_no, line.removesuffix("\n")


def read_records(
    root: str, path: str, file: str
) -> Iterator[tuple[str, list[str], list[str]]]:
    """Yield (path, header, fields) for each CSV record in ``file``."""
    csv.field_size_limit(sys.maxsize)
    with _wrap_text_stream(
        _open_input_stream(*_resolve_store_path(root, file)), newline=""
    ) as text_stream:
        records = csv.reader(text_stream)
        header = next(records, None)
        yield from ((path, header, fields) for fields in records)


def read_first_line(uri: str) -> Iterator[tuple[str, str]]:
    """Yield the URI and header line of a file without reading the rest of it."""
    with _wrap_text_stream(
        _open_input_stream(*resolve_uri(uri), compression="detect"), newline=None
    ) as text_stream:
        yield uri, text_stream.readline().removesuffix("\n")


def digest_file(uri: str) -> Iterator[tuple[str, str, int]]:
    """Stream a file and yield its URI, SHA-256 digest and number of unquoted line feeds."""
    digest = hashlib.sha256()
    line_feed_count = 0
    quote_count = 0
    with _open_input_stream(*resolve_uri(uri)) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            digest.update(chunk)
            segments = chunk.split(b'"')
            line_feed_count += b"".join(segments[quote_count % 2 :: 2]).count(b"\n")
            quote_count += len(segments) - 1
    yield uri, digest.hexdigest(), line_feed_count


def move_into(targets: Mapping[str, str], batches: Batches) -> Batches:
    """Move each file URI to the target for its parent folder name, or to ``targets['']``."""
    moved_count = 0
    for moved_count, (uri,) in enumerate(_iter_rows(batches), 1):
        system, source = resolve_uri(uri)
        *_, folder_name, file_name = source.split("/")
        _move_idempotently(
            system,
            source,
            f"{resolve_uri(targets.get(folder_name) or targets[''])[1]}/{file_name}",
        )
    yield pa.record_batch({"moved": [moved_count]})


def begin_promotion(root: str, dst: str, sources: list[str]) -> Iterator[tuple]:
    """Rename single-file drafts to ``dst``, or plan the remaining moves for a draft folder.

    Yields (dst, error, step, source, target) rows: either one error, or the planned moves, each
    assigned to one of four steps.
    """
    moves = []

    def promote_or_plan() -> None:
        system, target = _resolve_store_path(root, dst)
        for source in (
            _resolve_store_path(root, path)[1] for path in sources if path != dst
        ):
            if _is_file(system, f"{source}/{SUCCESS_MARKER}"):
                moves.extend(_plan_folder_moves(system, source, target))
                return
            if _is_file(system, source):
                _move_idempotently(system, source, target)
        if not (
            _is_file(system, target) or _is_file(system, f"{target}/{SUCCESS_MARKER}")
        ):
            raise FileNotFoundError("No such file")

    if error := _capture_error(promote_or_plan):
        yield dst, error, None, None, None
    else:
        yield from ((dst, None, *move) for move in moves)


def continue_promotion(
    root: str, dst: str, source: str, target: str
) -> Iterator[tuple[str, str]]:
    """Execute one move planned by ``begin_promotion`` and yield (dst, error) if it fails."""
    if error := _capture_error(
        _move_idempotently, resolve_uri(root)[0], source, target
    ):
        yield dst, error


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI to a file system and a path within it."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return fs.LocalFileSystem(), unquote(parsed_uri.path)
    base_uri = f"{_ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}/"
    if base_uri not in _filesystem_cache:
        system, base_path = fs.FileSystem.from_uri(base_uri)
        _filesystem_cache[base_uri] = fs.SubTreeFileSystem(base_path or "/", system)
    return _filesystem_cache[base_uri], unquote(parsed_uri.path).lstrip("/")


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a stream for an atomic write: a temporary file is renamed to ``path`` on success."""
    system.create_dir(path.rpartition("/")[0])
    temp_path = _hidden_temp_path(path, "partial")
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def _plan_folder_moves(
    system: fs.FileSystem, source: str, target: str
) -> Iterator[tuple]:
    """Yield the (step, source, target) moves that replace ``target`` with a folder export.

    An existing export's success marker is first renamed to the superseded marker. Steps 0 and 1
    move the old part files and that marker to a backup path, and steps 2 and 3 move in the new
    part files and their success marker. After an interruption, the markers therefore show whether
    the part files at the target are old or new.
    """
    backup_path = _hidden_temp_path(target, "superseded")
    if _is_file(system, target):
        _move_idempotently(system, target, backup_path)
    elif _is_file(system, f"{target}/{SUCCESS_MARKER}"):
        _move_idempotently(
            system, f"{target}/{SUCCESS_MARKER}", f"{target}/{_SUPERSEDED_MARKER}"
        )
    if _is_file(system, f"{target}/{_SUPERSEDED_MARKER}"):
        for name in _list_file_names(system, target):
            yield int(
                name == _SUPERSEDED_MARKER
            ), f"{target}/{name}", f"{backup_path}/{name}"
    for name in _list_file_names(system, source):
        yield 2 + (name == SUCCESS_MARKER), f"{source}/{name}", f"{target}/{name}"


def _move_idempotently(system: fs.FileSystem, source: str, target: str) -> None:
    system.create_dir(target.rpartition("/")[0])
    try:
        system.move(source, target)
    except FileNotFoundError:
        # Another attempt of this task may have already moved the file.
        if not _is_file(system, target):
            raise


def _capture_error(func: Callable, *args: object) -> str | None:
    try:
        func(*args)
    except (OSError, ValueError) as error:
        return str(error)
    return None


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def _open_input_stream(
    system: fs.FileSystem, path: str, compression: str | None = None
) -> pa.NativeFile:
    return system.open_input_stream(path, compression=compression)


def _wrap_text_stream(stream: pa.NativeFile, newline: str | None) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=newline
    )


def _is_file(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).is_file


def _list_file_names(system: fs.FileSystem, folder: str) -> list[str]:
    entries = system.get_file_info(fs.FileSelector(folder))
    return [entry.base_name for entry in entries if entry.is_file]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _is_safe_path(path: str) -> bool:
    return "\0" not in path and {"", ".", ".."}.isdisjoint(path.split("/"))


def _resolve_store_path(root: str, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` under ``root``, rejecting path traversal since paths come from the data."""
    if not _is_safe_path(path):
        raise ValueError(f"Not a path within the store: {path!r}")
    system, base_path = resolve_uri(root)
    return system, f"{base_path}/{path}"


def _hidden_temp_path(path: str, suffix: str) -> str:
    return f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.{suffix}"
