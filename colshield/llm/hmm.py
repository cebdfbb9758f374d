"""A hidden Markov model with forward-backward recursions vectorized across sequences (Rabiner, Proc. IEEE 1989)."""

from dataclasses import dataclass

import numpy as np

from colshield.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    ranges,
)

_TRANSITION_PRIOR = 0.1
_BACK_OFF = 0.1
_SYMBOLS_PER_BATCH = 1 << 17
# A product of this many emission and transition probabilities is still far from underflow.
_STEPS_PER_RESCALING = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters. ``emissions`` is indexed by (symbol, state) and ``transitions`` by (from state, to state)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, unigram: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with high self-transition probabilities and randomly perturbed unigram emissions."""
        perturbed = unigram[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(unigram), n_states)
        )
        uniform = np.full(n_states, 1 / n_states)
        return cls(
            uniform,
            0.98 * np.eye(n_states) + 0.02 * uniform,
            perturbed / perturbed.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, unigram: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step on summed :meth:`expected_counts`. Every state backs off to the unigram distribution."""
        emissions = counts[: len(unigram)] + unigram[:, None]
        transitions = counts[len(unigram) :] + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        emissions /= emissions.sum(axis=0)
        return cls(
            transitions[-1],
            transitions[:-1],
            (1 - _BACK_OFF) * emissions + _BACK_OFF * unigram[:, None],
        )

    def unpacked(self, sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode sequences packed as :func:`symbol_dtype` into a flat symbol array and the sequence lengths."""
        dtype = symbol_dtype(len(self.emissions))
        return (
            np.frombuffer(b"".join(sequences), dtype),
            np.fromiter(map(len, sequences), np.int64) // dtype.itemsize,
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, using the scaled forward algorithm."""
        order, starts, active_counts = _schedule_sequences(lengths)
        log_likelihoods = np.zeros(len(lengths))
        ones = np.ones(len(self.initial))
        state_probs = np.tile(self.initial, (len(lengths), 1))
        for step, n_active in enumerate(active_counts.tolist()):
            joint = self.emissions.take(symbols[starts[:n_active] + step], axis=0)
            joint *= state_probs[:n_active]
            scale = joint @ ones
            log_likelihoods[:n_active] += np.log10(scale)
            state_probs = joint @ self.transitions
            state_probs /= scale[:, None]
        return log_likelihoods[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, span: int = 256
    ) -> np.ndarray:
        """Run the E-step and return the expected emission, transition and initial-state counts.

        The result has one column per state. Its rows are one per symbol, one per previous state, and a final row
        of initial-state counts.

        To bound memory use, sequences are split into chunks of ``span`` symbols that are processed in batches. The
        counts still match those of the full sequences: each chunk is first reduced to a transfer matrix, and these
        matrices propagate the forward and backward vectors across chunk boundaries.
        """
        n_chunks = -(-lengths // span)
        sizes = np.minimum(
            span, lengths[lengths_to_segment_ids(n_chunks)] - span * ranges(0, n_chunks)
        )
        offsets = lengths_to_offsets(sizes)
        batches = [
            (idx, symbols[offsets[idx.start] : offsets[idx.stop]])
            for idx in portions(sizes, _SYMBOLS_PER_BATCH)
        ]
        matrices = np.concatenate(
            [self._piece_matrices(batch, sizes[idx]) for idx, batch in batches]
        )
        priors, end_betas, boundary_counts, initial_counts = self._carried(
            matrices, n_chunks
        )
        counts = sum(
            self._piece_counts(batch, sizes[idx], priors[idx], end_betas[idx])
            for idx, batch in batches
        )
        counts[len(self.emissions) :] += boundary_counts
        return np.vstack([counts, initial_counts])

    def _piece_matrices(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each chunk's transfer matrix: P(symbols, last state = column | first state = row), up to scale."""
        order, starts, active_counts = _schedule_sequences(lengths)
        n_states = len(self.initial)
        matrices = np.tile(np.eye(n_states), (len(lengths), 1, 1))
        for step, n_active in enumerate(active_counts.tolist()):
            active = matrices[:n_active]
            propagated = (
                (active.reshape(-1, n_states) @ self.transitions).reshape(active.shape)
                if step
                else active
            )
            np.multiply(
                propagated,
                self.emissions.take(symbols[starts[:n_active] + step], axis=0)[:, None],
                out=active,
            )
            if step % _STEPS_PER_RESCALING == 0:
                active /= active.sum(axis=(1, 2), keepdims=True)
        return matrices[np.argsort(order)]

    def _carried(
        self, matrices: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Propagate the forward and backward vectors across chunk boundaries.

        Returns the prior over each chunk's first state, the backward vector at each chunk's last position, the
        expected transition counts between chunks, and the expected initial-state counts.
        """
        _, first_chunks, active_counts = _schedule_sequences(n_chunks)
        later_chunks = [
            first_chunks[:n_active] + step
            for step, n_active in enumerate(active_counts.tolist())
        ][1:]
        priors = np.tile(self.initial, (len(matrices), 1))
        end_betas = np.ones(matrices.shape[:2])

        def propagate_forward(chunks: np.ndarray) -> np.ndarray:
            return _normalize_rows(
                np.einsum("pi,pij->pj", priors[chunks], matrices[chunks])
            )

        def propagate_backward(chunks: np.ndarray) -> np.ndarray:
            return _normalize_rows(
                np.einsum("pij,pj->pi", matrices[chunks], end_betas[chunks])
            )

        for chunks in later_chunks:
            priors[chunks] = propagate_forward(chunks - 1) @ self.transitions
        transition_weights = np.zeros_like(self.transitions)
        for chunks in reversed(later_chunks):
            prev_alpha = propagate_forward(chunks - 1)
            next_beta = propagate_backward(chunks)
            next_beta /= (priors[chunks] * next_beta).sum(axis=1, keepdims=True)
            end_betas[chunks - 1] = next_beta @ self.transitions.T
            transition_weights += prev_alpha.T @ next_beta
        initial_counts = _normalize_rows(
            self.initial * propagate_backward(first_chunks)
        ).sum(axis=0)
        return priors, end_betas, transition_weights * self.transitions, initial_counts

    def _piece_counts(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        priors: np.ndarray,
        end_betas: np.ndarray,
    ) -> np.ndarray:
        """Return the expected emission and transition counts within the chunks."""
        order, starts, active_counts = _schedule_sequences(lengths)
        time_major = symbols[
            starts[ranges(0, active_counts)] + lengths_to_segment_ids(active_counts)
        ].astype(np.intp)
        offsets = lengths_to_offsets(active_counts).tolist()
        ones = np.ones(len(self.initial))
        steps = [slice(start, end) for start, end in zip(offsets, offsets[1:])]

        # Divide each token's emission row by its scaling factor to keep the forward and backward values near 1.
        scaled = self.emissions.take(time_major, axis=0)
        occupancy = np.empty_like(scaled)
        state_probs = priors[order]
        for step in steps:
            state_probs = state_probs[: step.stop - step.start]
            scaled[step] /= ((state_probs * scaled[step]) @ ones)[:, None]
            state_probs = (
                np.multiply(state_probs, scaled[step], out=occupancy[step])
                @ self.transitions
            )

        last_positions = np.take(offsets, lengths[order] - 1) + np.arange(len(lengths))
        occupancy[last_positions] *= end_betas[order]
        scaled[last_positions] *= end_betas[order]
        transition_weights = np.zeros_like(self.transitions)
        next_beta = np.zeros((0, len(ones)))
        for step in reversed(steps):
            continuing = slice(step.start, step.start + len(next_beta))
            transition_weights += occupancy[continuing].T @ next_beta
            beta = next_beta @ self.transitions.T
            occupancy[continuing] *= beta
            scaled[continuing] *= beta
            next_beta = scaled[step]
        emission_counts = np.column_stack(
            [
                np.bincount(time_major, gamma, len(self.emissions))
                for gamma in occupancy.T
            ]
        )
        return np.vstack([emission_counts, transition_weights * self.transitions])


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the smallest little-endian dtype that can represent every symbol."""
    return np.min_scalar_type(n_symbols - 1).newbyteorder("<")


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _schedule_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest-first sequence order, the start offsets in that order, and the active count per step."""
    order = np.argsort(-lengths, kind="stable")
    return (
        order,
        lengths_to_offsets(lengths)[order],
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )
