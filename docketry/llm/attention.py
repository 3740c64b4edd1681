"""A single-layer causal self-attention network in NumPy, with manual backpropagation.

The output layer is a hierarchical softmax with frequent tokens near the root (Morin and Bengio,
2005), so each token needs about 40 logits instead of one per vocabulary entry. Every softmax uses
a piecewise linear approximation of the exponential, and its probabilities still sum to one.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docketry.llm.batches import Ragged, counting

_BRANCHING_FACTOR = 16
_UNSEEN_PSEUDOCOUNT = 0.01
_MAX_EXPONENT = 30
_ACCUMULATION_CHUNK_SIZE = 8
_FEW_VISITORS = 24
# Multi-pass array operations process this many values at a time, to stay within the CPU cache.
_BLOCK_SIZE = 1 << 16

# Bit pattern of float32 1.0 as an integer. It increases by 2**23 each time the float doubles.
_FLOAT32_ONE_BITS = 127 << 23
_BITS_PER_NAT = (1 << 23) / math.log(2)


@dataclass(frozen=True)
class NetworkShape:
    """The network's embedding dimension and context length in tokens."""

    width: int = 16
    context: int = 16


class Windows(NamedTuple):
    """A batch of context windows for next-token prediction at the ``scored`` positions."""

    inputs: np.ndarray
    scored: np.ndarray
    targets: np.ndarray
    owners: np.ndarray


def iter_window_batches(
    docs: Ragged,
    context: int,
    overlap: int,
    batch_sizes: Iterator[int],
    order: np.random.Generator | None = None,
) -> Iterator[Windows]:
    """Yield batches of sliding windows that score every token exactly once.

    All documents must end in the same token ID, which also serves as the start token. Every window
    after a document's first repeats ``overlap`` tokens as unscored context. If a random generator
    is passed as ``order``, the windows are shuffled.
    """
    stride = context - overlap
    n_windows = np.maximum(-(-(docs.lengths - overlap) // stride), 1)
    doc_indices = np.repeat(np.arange(docs.n_rows), n_windows)
    window_indices = counting(n_windows)
    starts = docs.offsets[doc_indices] + window_indices * stride
    first_scored = np.where(window_indices > 0, overlap, 0)
    n_scored = (
        np.minimum(docs.offsets[doc_indices + 1] - starts, context) - first_scored
    )
    shifted = np.concatenate(
        [docs.values[-1:], docs.values, np.zeros(context, docs.values.dtype)]
    )
    spans = sliding_window_view(shifted, context + 1)
    # Grouping the documents' first windows lets the other batches skip their overlap positions.
    pending = (
        order.permutation(len(starts))
        if order
        else np.argsort(window_indices > 0, kind="stable")
    )
    while len(pending):
        batch_size = next(batch_sizes)
        batch = np.sort(pending[:batch_size])
        pending = pending[batch_size:]
        tokens = spans[starts.take(batch)]
        lengths = n_scored.take(batch)
        scored = _concat_ranges(
            np.arange(len(batch)) * context + first_scored.take(batch), lengths
        )
        targets = tokens[:, 1:].ravel().take(scored)
        yield Windows(
            tokens[:, :-1], scored, targets, doc_indices.take(batch).repeat(lengths)
        )


class TokenTree:
    """A 16-ary Huffman tree over the vocabulary, with each token's path from the root."""

    def __init__(self, counts: np.ndarray):
        n_leaves = len(counts) + (1 - len(counts)) % (_BRANCHING_FACTOR - 1)
        # Leaves beyond the vocabulary pad the least frequent node and get negligible probability.
        freqs = [
            *(counts + _UNSEEN_PSEUDOCOUNT).tolist(),
            *[1e-20] * (n_leaves - len(counts)),
        ]
        heap = sorted(zip(freqs, range(n_leaves)))
        child_lists = []
        while len(heap) > 1:
            siblings = [heapq.heappop(heap) for _ in range(_BRANCHING_FACTOR)]
            child_lists.append([child for _, child in siblings])
            freqs.append(sum(freq for freq, _ in siblings))
            heapq.heappush(heap, (freqs[-1], len(freqs) - 1))
        children = np.array(child_lists)
        freqs = np.array(freqs)
        self.log_shares: np.ndarray = np.log(freqs[children] / freqs[n_leaves:, None])

        paths = {len(freqs) - 1: []}
        for node in reversed(range(len(child_lists))):
            parent_path = paths[n_leaves + node]
            for branch, child in enumerate(child_lists[node]):
                paths[child] = [*parent_path, node * _BRANCHING_FACTOR + branch]
        steps = np.full((max(map(len, paths.values())), len(counts)), -1, np.int32)
        for token in range(len(counts)):
            steps[: len(paths[token]), token] = paths[token]
        # A step encodes (node, branch) as one integer. Path order keeps a node's tokens contiguous.
        self.paths: np.ndarray = steps.T.copy()
        ranks = np.argsort(np.lexsort(steps[::-1]))
        self.ranks: np.ndarray = ranks.astype(np.min_scalar_type(len(counts)))


class Weights(NamedTuple):
    """The network's weight tensors. The last element of each branch vector is its bias."""

    embeddings: np.ndarray
    branches: np.ndarray
    query: np.ndarray
    value: np.ndarray
    position_bias: np.ndarray


class TokenVectors(NamedTuple):
    """Per-token attention vectors. A single head needs no key matrix, so keys are embeddings."""

    keys: np.ndarray
    queries: np.ndarray
    values: np.ndarray


class _Activations(NamedTuple):
    keys: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    output: np.ndarray


class _SparseNodes(NamedTuple):
    """Tree nodes with few targets (most nodes), with ``states`` padded for one batched matmul.

    ``filled`` indexes the non-padding rows of ``states``. ``targets`` and ``steps`` hold the target
    index and path step index of each of those rows.
    """

    states: np.ndarray
    filled: np.ndarray
    targets: np.ndarray
    steps: np.ndarray


class _BranchPredictions(NamedTuple):
    """Hierarchical softmax outputs for targets in tree order, with a row of ``odds`` per path step.

    The sparse nodes (``quiet``) come last in ``nodes``. For each dense node, ``visits`` holds its
    slices of ``states`` and of the path steps.
    """

    order: np.ndarray
    states: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    visits: list[tuple[slice, slice]]
    quiet: _SparseNodes
    odds: np.ndarray
    taken: np.ndarray


class _TokenGroups:
    """Inputs grouped by token: the distinct ``tokens``, and the inverse indices in ``numbers``."""

    def __init__(self, inputs: np.ndarray):
        flat = inputs.ravel()
        order = flat.argsort(kind="stable")
        bounds = _run_bounds(flat.take(order))
        counts = bounds[1:] - bounds[:-1]
        self.tokens: np.ndarray = flat.take(order.take(bounds[:-1])).astype(np.intp)
        self.numbers: np.ndarray = np.empty(inputs.shape, np.intp)
        self.numbers.ravel()[order] = np.arange(len(counts)).repeat(counts)

        # Pad each token's positions to fixed-size chunks, which can be summed in one pass.
        self._n_bundles = -(-counts // _ACCUMULATION_CHUNK_SIZE)
        self._firsts = self._n_bundles.cumsum() - self._n_bundles
        self._bundles = np.full(
            (self._n_bundles.sum(), _ACCUMULATION_CHUNK_SIZE), len(flat)
        )
        self._bundles.ravel()[
            _concat_ranges(self._firsts * _ACCUMULATION_CHUNK_SIZE, counts)
        ] = order

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum per-position rows by token. ``rows`` must end with an extra padding row of zeros."""
        chunk_sums = rows.take(self._bundles.T, axis=0).sum(axis=0)
        sums = chunk_sums.take(self._firsts, axis=0)
        multi_chunk_groups = (self._n_bundles > 1).nonzero()[0]
        n_chunks = self._n_bundles.take(multi_chunk_groups)
        partial_sums = chunk_sums.take(
            _concat_ranges(self._firsts.take(multi_chunk_groups), n_chunks), axis=0
        )
        sums[multi_chunk_groups] = np.add.reduceat(
            partial_sums, n_chunks.cumsum() - n_chunks, axis=0
        )
        return sums


class Network:
    """An attention network backed by a flat ``parameters`` vector, randomly initialized if None."""

    def __init__(
        self, shape: NetworkShape, tree: TokenTree, parameters: np.ndarray | None = None
    ):
        self._sizes = Weights(
            embeddings=(len(tree.ranks), shape.width),
            branches=(*tree.log_shares.shape, shape.width),
            query=(shape.width, shape.width),
            value=(shape.width, shape.width),
            position_bias=(shape.context,),
        )
        self.shape, self.tree = shape, tree
        self.parameters = (
            self._initial() if parameters is None else parameters.astype(np.float32)
        )
        self.weights = self._views(self.parameters)
        self._squares: Weights | None = None
        lags = np.subtract.outer(np.arange(shape.context), np.arange(shape.context))
        self._lags = np.maximum(lags, 0)
        self._causal = (lags >= 0).astype(np.float32)

    def vectors(self, tokens: np.ndarray | slice = slice(None)) -> TokenVectors:
        """Compute attention vectors for ``tokens`` (default: all), valid until weights change."""
        keys = _rows(self.weights.embeddings, tokens)
        return TokenVectors(keys, keys @ self.weights.query, keys @ self.weights.value)

    def log_chances(
        self, batch: Windows, vectors: TokenVectors | None = None
    ) -> np.ndarray:
        """Return the natural log probability of each target in the batch.

        Pass precomputed ``vectors`` for all tokens to avoid recomputing them for each batch.
        """
        vectors, (n_windows, context) = vectors or self.vectors(), batch.inputs.shape
        rows = batch.scored // context
        n_skipped = (batch.scored - rows * context).min()
        position_weights = self._nearness()[n_skipped:]
        windows_per_block = -(-_BLOCK_SIZE // context**2)
        output = np.empty(
            (n_windows, context - n_skipped, self.shape.width), np.float32
        )
        for start in range(0, n_windows, windows_per_block):
            block = slice(start, start + windows_per_block)
            _forward(
                vectors,
                batch.inputs[block].astype(np.intp),
                position_weights,
                output[block],
            )
        choices = self._descend(
            output, batch.scored - n_skipped * (rows + 1), batch.targets
        )
        step_probs = choices.odds.take(choices.taken) / _row_sums(choices.odds).ravel()
        step_probs = step_probs.astype(float)
        probs = np.ones(len(rows))
        log_probs = np.empty(len(rows))
        for targets, steps in choices.visits:
            probs[targets] *= step_probs[steps]
        np.multiply.at(
            probs, choices.quiet.targets, step_probs.take(choices.quiet.steps)
        )
        log_probs[choices.order] = np.log(probs)
        return log_probs

    def learn(self, batch: Windows, learning_rate: float) -> None:
        """Run one Adagrad step on the batch's log loss, updating only the rows the batch used."""
        if self._squares is None:
            self._squares = self._views(np.ones_like(self.parameters))
        param_groups = zip(
            self.weights, self._squares, self.gradients(batch), strict=True
        )
        for weights, accumulator, (rows, gradient) in param_groups:
            sum_squares = gradient * gradient
            sum_squares += _rows(accumulator, rows)
            accumulator[rows] = sum_squares
            gradient *= -learning_rate
            gradient /= np.sqrt(sum_squares, out=sum_squares)
            gradient += _rows(weights, rows)
            weights[rows] = gradient

    def gradients(self, batch: Windows) -> Weights:
        """Return the rows the batch used and their log loss gradients, for each weight tensor.

        The query and value projections are applied once per distinct token, not per occurrence.
        """
        weights = self.weights
        groups = _TokenGroups(batch.inputs)
        vectors = self.vectors(groups.tokens)
        activations = _forward(vectors, groups.numbers, self._nearness())
        choices = self._descend(activations.output, batch.scored, batch.targets)
        # The extra last row stays zero. It is the gradient at unscored positions and pads the sums.
        d_rows = np.zeros((batch.inputs.size + 1, self.shape.width), np.float32)
        d_branches = _backprop_branches(choices, d_rows)
        source_rows = np.full(batch.inputs.shape, batch.inputs.size)
        source_rows.ravel()[batch.scored.take(choices.order)] = np.arange(
            len(choices.order)
        )
        d_output = d_rows.take(source_rows, axis=0, out=activations.output, mode="clip")

        d_scores = d_output @ _batch_transpose(activations.values)
        d_scores *= activations.attention
        d_per_position = d_rows[:-1].reshape(d_output.shape)
        np.matmul(_batch_transpose(activations.attention), d_output, out=d_per_position)
        d_values = groups.sums(d_rows)
        d_scores -= np.multiply(
            activations.attention, _row_sums(d_scores), out=activations.attention
        )
        np.matmul(d_scores, activations.keys, out=d_per_position)
        d_queries = groups.sums(d_rows)
        np.matmul(_batch_transpose(d_scores), activations.queries, out=d_per_position)
        d_per_position += d_output
        d_keys = (
            groups.sums(d_rows)
            + d_queries @ weights.query.T
            + d_values @ weights.value.T
        )
        d_position_bias = np.bincount(self._lags.ravel(), d_scores.sum(axis=0).ravel())
        return Weights(
            embeddings=(groups.tokens, d_keys),
            branches=(choices.nodes, d_branches),
            query=(slice(None), vectors.keys.T @ d_queries),
            value=(slice(None), vectors.keys.T @ d_values),
            position_bias=(slice(None), d_position_bias),
        )

    def _nearness(self) -> np.ndarray:
        """Return the exponentiated relative position bias with the causal mask applied."""
        return np.exp(self.weights.position_bias).take(self._lags) * self._causal

    def _descend(
        self, output: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> _BranchPredictions:
        order = self.tree.ranks.take(targets).argsort(kind="stable")
        targets = targets.take(order)
        states = _flatten_batch(output).take(positions.take(order), axis=0)
        states[:, -1] = 1

        # Sorting groups equal targets into runs, so each path is looked up only once.
        bounds = _run_bounds(targets)
        paths = self.tree.paths.take(targets.take(bounds[:-1]), axis=0).T.ravel()
        valid_steps = (paths >= 0).nonzero()[0]
        run_ids, (nodes, branch_ids) = valid_steps % (len(bounds) - 1), np.divmod(
            paths.take(valid_steps), _BRANCHING_FACTOR
        )
        run_lengths = (bounds[1:] - bounds[:-1]).take(run_ids)
        node_starts = _run_bounds(nodes)[:-1]
        counts = np.add.reduceat(run_lengths, node_starts)
        node_info = np.array(
            [
                nodes[node_starts],
                bounds[run_ids[node_starts]],
                counts.cumsum() - counts,
                counts,
            ]
        )
        dense_info = node_info[:, counts > _FEW_VISITORS]
        sparse_info = node_info[:, counts <= _FEW_VISITORS]
        dense_slices = [
            (slice(row, row + n), slice(step, step + n))
            for _, row, step, n in dense_info.T.tolist()
        ]
        sparse = _build_sparse_nodes(states, *sparse_info[1:])
        nodes = np.concatenate([dense_info[0], sparse_info[0]])

        branches = self.weights.branches.take(nodes, axis=0)
        branches_t = _batch_transpose(branches).copy()
        odds = np.empty((counts.sum(), _BRANCHING_FACTOR), np.float32)
        for (rows, steps), branch in zip(dense_slices, branches_t):
            states[rows].dot(branch, odds[steps])
        odds[sparse.steps] = _flatten_batch(
            sparse.states @ branches_t[len(dense_slices) :]
        ).take(sparse.filled, axis=0)
        for start in range(0, odds.size, _BLOCK_SIZE):
            logits = odds.ravel()[start : start + _BLOCK_SIZE]
            logits[:] = _exp(logits)
        target_branches = branch_ids.astype(np.intp).repeat(run_lengths)
        target_branches += np.arange(0, odds.size, _BRANCHING_FACTOR)
        return _BranchPredictions(
            order, states, nodes, branches, dense_slices, sparse, odds, target_branches
        )

    def _views(self, flat: np.ndarray) -> Weights:
        parts = np.split(
            flat, np.cumsum([math.prod(size) for size in self._sizes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._sizes))

    def _initial(self) -> np.ndarray:
        """Initialize parameters to a unigram model, with attention biased toward recent tokens."""
        flat = np.zeros(sum(map(math.prod, self._sizes)), np.float32)
        weights = self._views(flat)
        rng = np.random.default_rng(0)
        weights.embeddings[:] = rng.normal(0, 0.2, weights.embeddings.shape)
        for matrix in weights.query, weights.value:
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(len(matrix)), matrix.shape)
        weights.branches[:, :, -1] = _log(np.exp(self.tree.log_shares))
        weights.position_bias[:] = -np.sqrt(np.abs(np.arange(self.shape.context) - 1))
        return flat


def _forward(
    vectors: TokenVectors,
    inputs: np.ndarray,
    position_weights: np.ndarray,
    out: np.ndarray | None = None,
) -> _Activations:
    """Apply causal self-attention with a residual connection. ``inputs`` index into ``vectors``.

    Outputs are computed only for each window's last positions, one per row of ``position_weights``.
    """
    query_slice = np.s_[:, -len(position_weights) :]
    keys = vectors.keys.take(inputs, axis=0)
    queries = vectors.queries.take(inputs[query_slice], axis=0)
    attention = _exp(queries @ _batch_transpose(keys))
    attention *= position_weights
    attention *= 1 / _row_sums(attention)
    values = vectors.values.take(inputs, axis=0)
    output = np.matmul(attention, values, out=out)
    output += keys[query_slice]
    return _Activations(keys, queries, values, attention, output)


def _build_sparse_nodes(
    states: np.ndarray,
    target_offsets: np.ndarray,
    step_offsets: np.ndarray,
    counts: np.ndarray,
) -> _SparseNodes:
    padded_indices = target_offsets[:, None] + np.arange(_FEW_VISITORS)
    valid_rows = _concat_ranges(
        np.arange(0, padded_indices.size, _FEW_VISITORS), counts
    )
    padded_states = states.take(padded_indices, axis=0, mode="clip")
    return _SparseNodes(
        padded_states,
        valid_rows,
        padded_indices.take(valid_rows),
        _concat_ranges(step_offsets, counts),
    )


def _backprop_branches(choices: _BranchPredictions, d_states: np.ndarray) -> np.ndarray:
    """Return the branch weight gradients and accumulate the state gradients into ``d_states``."""
    _, states, _, branches, dense_slices, sparse, d_logits, target_branches = choices
    d_logits *= 1 / _row_sums(d_logits)
    d_logits.ravel()[target_branches] = d_logits.take(target_branches) - 1
    d_branches = np.empty_like(branches)
    width = states.shape[1]
    for (targets, steps), branch, d_branch in zip(dense_slices, branches, d_branches):
        d_node_logits = d_logits[steps]
        d_state = d_states[targets]
        d_node_logits.T.dot(states[targets], d_branch)
        d_state += d_node_logits.dot(branch)

    d_padded_logits = np.zeros(
        (len(sparse.states), _FEW_VISITORS, _BRANCHING_FACTOR), np.float32
    )
    _flatten_batch(d_padded_logits)[sparse.filled] = d_logits.take(sparse.steps, axis=0)
    np.matmul(
        _batch_transpose(d_padded_logits),
        sparse.states,
        out=d_branches[len(dense_slices) :],
    )
    d_sparse_states = _flatten_batch(
        d_padded_logits @ branches[len(dense_slices) :]
    ).take(sparse.filled, axis=0)
    flat_indices = sparse.targets[:, None] * width + np.arange(width)
    np.add.at(d_states.ravel(), flat_indices.ravel(), d_sparse_states.ravel())
    d_states[:, -1] = 0
    return d_branches


def _exp(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph, 1999).

    This overestimates by at most 6.2% and is several times faster where ``np.exp`` is not
    vectorized. The input array is overwritten.
    """
    flat = exponents.ravel()
    if flat.min() < -_MAX_EXPONENT or flat.max() > _MAX_EXPONENT:
        flat.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=flat)
    flat *= _BITS_PER_NAT
    bits = flat.view(np.int32)
    bits[:] = flat
    bits += _FLOAT32_ONE_BITS
    return flat.reshape(exponents.shape)


def _log(values: np.ndarray) -> np.ndarray:
    """Compute the inverse of ``_exp``."""
    return (
        values.astype(np.float32).view(np.int32) - _FLOAT32_ONE_BITS
    ) / _BITS_PER_NAT


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)


def _flatten_batch(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _rows(array: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Select rows by slice or index array. ``take`` is several times faster than fancy indexing."""
    return array[rows] if isinstance(rows, slice) else array.take(rows, axis=0)


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    """Return row sums as a column. For short rows, a matmul is faster than a reduction."""
    sums = _flatten_batch(matrices) @ np.ones(matrices.shape[-1], np.float32)
    return sums.reshape(*matrices.shape[:-1], 1)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices
