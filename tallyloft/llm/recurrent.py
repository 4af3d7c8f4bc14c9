"""A bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of word vectors, shaped (words, windows, features), with
the number of real words in each window. The output is one logit for each window.
Words may also come with rows of an embedding table, which is learned with the
network; the sum of a word's rows is added to its vector as further features.
"""

from __future__ import annotations

import numpy as np

FORWARD, BACKWARD = "f", "b"
#: Pull of the embedding table towards zero, and the share of embeddings left out at each training step.
TABLE_DECAY, LEFT_OUT = 1.0, 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_network(n_features: int, hidden: int = 8, seed: int = 7, table: tuple[int, int] = (0, 0)) -> dict[str, np.ndarray]:
    """Random weights; ``table`` gives the rows and columns of the embedding table, if there is one."""
    rng = np.random.default_rng(seed)
    weights: dict[str, np.ndarray] = {}
    n_features += table[1]
    for side in (FORWARD, BACKWARD):
        weights |= {
            f"{side}_in": rng.normal(0, 0.4, (n_features, 3 * hidden)),
            f"{side}_state": rng.normal(0, 0.3, (hidden, 3 * hidden)),
            f"{side}_bias": np.zeros(3 * hidden),
        }
    weights |= {
        "look": rng.normal(0, 0.3, (2 * hidden, hidden)), "focus": rng.normal(0, 0.3, hidden),
        "out": rng.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1),
    }
    if table[1]:
        weights["table"] = rng.normal(0, 0.05, table)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def embedded(weights: dict, rows: np.ndarray) -> np.ndarray:
    """Sum of the table's rows that the last axis of ``rows`` names."""
    found = weights["table"][rows[..., 0]]
    for k in range(1, rows.shape[-1]):
        found += weights["table"][rows[..., k]]
    return found


def _run(weights: dict, side: str, x: np.ndarray, real: np.ndarray, kept: list | None) -> np.ndarray:
    """States after every word in reading direction; padding leaves the state as it was."""
    words, windows, _ = x.shape
    hidden = weights[f"{side}_state"].shape[0]
    whole = real.all(axis=1)
    inputs = x @ weights[f"{side}_in"] + weights[f"{side}_bias"]
    states = np.zeros((words, windows, hidden), np.float32)
    state = np.zeros((windows, hidden), np.float32)
    for t in range(words) if side == FORWARD else reversed(range(words)):
        recurrent = state @ weights[f"{side}_state"]
        gates = _sigmoid(inputs[t, :, :2 * hidden] + recurrent[:, :2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(inputs[t, :, 2 * hidden:] + reset * recurrent[:, 2 * hidden:])
        after = fresh + keep * (state - fresh)
        if not whole[t]:
            after = np.where(real[t, :, None], after, state)
        if kept is not None:
            kept.append((t, state, keep, reset, fresh, recurrent[:, 2 * hidden:]))
        states[t] = state = after
    return states


def logits(weights: dict, x: np.ndarray, lengths: np.ndarray, kept: dict | None = None) -> np.ndarray:
    real = np.arange(len(x))[:, None] < lengths
    steps = {side: [] if kept is not None else None for side in (FORWARD, BACKWARD)}
    states = np.concatenate([_run(weights, side, x, real, steps[side]) for side in (FORWARD, BACKWARD)], axis=2)
    looked = np.tanh(states @ weights["look"])
    focus = np.where(real, looked @ weights["focus"], -np.inf)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", focus, states)
    if kept is not None:
        kept |= {"real": real, "steps": steps, "states": states, "looked": looked, "focus": focus, "pooled": pooled}
    return pooled @ weights["out"] + weights["out_bias"][0]


def _gradients(weights: dict, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray,
               rows: np.ndarray | None = None, share: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss, by backpropagation through time.

    ``share`` scales each word's embedding; 0 leaves it out.
    """
    kept: dict = {}
    if rows is not None:
        x = np.concatenate([x, embedded(weights, rows) * share], axis=2).astype(np.float32)
    error = ((_sigmoid(logits(weights, x, lengths, kept)) - labels) / len(labels)).astype(np.float32)
    states, looked, focus = kept["states"], kept["looked"], kept["focus"]
    to_pooled = error[:, None] * weights["out"]
    to_states = focus[:, :, None] * to_pooled
    to_focus = np.einsum("tnh,nh->tn", states, to_pooled)
    to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
    to_looked = to_focus[:, :, None] * weights["focus"] * (1 - looked ** 2)
    to_states += to_looked @ weights["look"].T
    found = {
        "out": kept["pooled"].T @ error, "out_bias": error.sum(keepdims=True),
        "focus": np.einsum("tnh,tn->h", looked, to_focus), "look": np.einsum("tni,tnj->ij", states, to_looked),
    }
    hidden = weights["f_state"].shape[0]
    to_x = np.zeros_like(x)
    for side, part in ((FORWARD, slice(0, hidden)), (BACKWARD, slice(hidden, None))):
        inner = weights[f"{side}_state"]
        to_inputs = np.zeros((*x.shape[:2], 3 * hidden), np.float32)
        found[f"{side}_state"] = np.zeros_like(inner)
        carried = np.zeros((x.shape[1], hidden), np.float32)
        for t, state, keep, reset, fresh, recurrent in reversed(kept["steps"][side]):
            real = kept["real"][t, :, None]
            total = carried + to_states[t, :, part]
            to_after = np.where(real, total, 0)
            to_fresh = to_after * (1 - keep) * (1 - fresh ** 2)
            to_keep = to_after * (state - fresh) * keep * (1 - keep)
            to_reset = to_fresh * recurrent * reset * (1 - reset)
            to_inputs[t] = np.concatenate([to_keep, to_reset, to_fresh], axis=1)
            to_recurrent = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=1)
            found[f"{side}_state"] += state.T @ to_recurrent
            carried = np.where(real, to_after * keep, total) + to_recurrent @ inner.T
        found[f"{side}_in"] = np.einsum("tni,tnj->ij", x, to_inputs)
        found[f"{side}_bias"] = to_inputs.sum(axis=(0, 1))
        to_x += to_inputs @ weights[f"{side}_in"].T
    if rows is not None:
        size, width = weights["table"].shape
        at, to_words = rows.reshape(-1), (to_x[:, :, -width:] * share).reshape(-1, width)
        found["table"] = np.stack([np.bincount(at, np.repeat(column, rows.shape[2]), size) for column in to_words.T],
                                  axis=1).astype(np.float32)
    return found


def train(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 7, rows: np.ndarray | None = None,
          table: tuple[int, int] = (0, 0)) -> dict[str, np.ndarray]:
    """Fit a new network to labelled windows with Adam; ``rows`` are the words' rows of the embedding table."""
    weights = new_network(x.shape[2], seed=seed, table=table)
    rng = np.random.default_rng(seed)
    slow = {k: np.zeros_like(v) for k, v in weights.items()}
    scale = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(x.shape[1])
        for at in range(0, x.shape[1], batch):
            some = order[at:at + batch]
            step += 1
            if rows is None:
                found = _gradients(weights, x[:, some], lengths[some], labels[some])
            else:
                share = (rng.random((len(x), len(some), 1)) >= LEFT_OUT) / np.float32(1 - LEFT_OUT)
                found = _gradients(weights, x[:, some], lengths[some], labels[some], rows[:, some], share)
            for k, g in found.items():
                slow[k] = 0.9 * slow[k] + 0.1 * g
                scale[k] = 0.99 * scale[k] + 0.01 * g ** 2
                move = slow[k] / (1 - 0.9 ** step) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-7)
                pull = (TABLE_DECAY if k == "table" else decay) * weights[k]
                weights[k] = (weights[k] - rate * (1 - epoch / epochs) * (move + pull)).astype(np.float32)
    return weights
