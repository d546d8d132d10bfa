"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017), and its memory-mapped storage."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from shutterwatch.llm.arrays import to_list_array, lengths_to_offsets, find_run_starts
from shutterwatch.llm.elias_fano import EliasFano
from shutterwatch.sources.filesystem import in_task

# A one-byte `code` represents the probability 10 ** (-code ** 2 / COST_UNITS), with the highest precision near 1.
# Costs are the integers `code ** 2`, so their sums do not depend on summation order.
COST_UNITS = 4096


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize each probability to the nearest one-byte code."""
    return (
        np.rint(np.sqrt(np.maximum(-np.log10(probabilities), 0) * COST_UNITS))
        .clip(max=255)
        .astype(np.uint8)
    )


def codes_to_costs(codes: np.ndarray) -> np.ndarray:
    """Convert codes to costs: negative log10 probabilities scaled by ``COST_UNITS``."""
    return np.square(codes, dtype=np.int64)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to a single Arrow file."""
    batch = pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    filesystem, path = in_task(uri)
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays in an Arrow file. Files on remote filesystems are read into memory instead."""
    filesystem, path = in_task(uri)
    with (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


class NgramTrie:
    """Trie of equal-length paths (a context followed by a word), with one code per context and one per path.

    Each level has two monotone sequences. ``pointers`` holds the offset of each parent node's first child.
    ``symbols`` holds each child's symbol plus the last value before its sibling group, so a child is found by a
    successor search relative to its context.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.context_codes = arrays["context_codes"]
        self.path_codes = arrays["path_codes"]
        self.levels = [
            (
                EliasFano(arrays[f"pointers{depth}"]),
                EliasFano(arrays[f"symbols{depth}"]),
            )
            for depth in range(len(arrays) // 2 - 1)
        ]

    @staticmethod
    def encode(
        paths: Sequence[np.ndarray], context_codes: np.ndarray, path_codes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build the trie arrays from distinct, sorted paths, given as one column of positive symbols per level."""
        arrays = {"context_codes": context_codes, "path_codes": path_codes}
        parents = np.zeros(1, dtype=int)
        for depth, column in enumerate(paths):
            nodes = find_run_starts(*paths[: depth + 1])
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            symbols = column[nodes]
            symbols += np.repeat(
                lengths_to_offsets(symbols[pointers[1:] - 1])[:-1], np.diff(pointers)
            )
            arrays[f"pointers{depth}"] = EliasFano.encode(pointers)
            arrays[f"symbols{depth}"] = EliasFano.encode(np.insert(symbols, 0, 0))
            parents = nodes
        return arrays

    def look_up(self, paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each path is stored, and its code, falling back to its context's code and then to 0."""
        rows = np.arange(len(paths[0]))
        nodes = np.zeros_like(rows)
        codes = np.zeros(len(rows), np.uint8)
        is_stored = np.zeros(len(rows), bool)
        for depth, (pointers, symbols) in enumerate(self.levels):
            if depth == len(self.levels) - 1:
                codes[rows] = self.context_codes[nodes]
            # Consecutive paths with the same node and next symbol share one search.
            query_symbols = paths[depth][rows]
            run_starts = find_run_starts(nodes, query_symbols)
            parents = find_run_starts(nodes[run_starts])
            sibling_counts = np.diff(parents, append=len(run_starts))
            parents = nodes[run_starts[parents]]
            targets = (
                np.repeat(symbols[pointers[parents]], sibling_counts)
                + query_symbols[run_starts]
            )
            positions = np.minimum(
                symbols.successors(targets),
                np.repeat(pointers[parents + 1], sibling_counts),
            )
            children = np.repeat(
                np.where(symbols[positions] == targets, positions - 1, -1),
                np.diff(run_starts, append=len(rows)),
            )
            rows = rows[children >= 0]
            nodes = children[children >= 0]
        codes[rows], is_stored[rows] = self.path_codes[nodes], True
        return is_stored, codes
