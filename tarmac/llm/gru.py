"""A small gated recurrent language model in numpy: class-factored softmax, truncated backpropagation, carried state."""

from __future__ import annotations

import heapq

import numpy as np

#: Words with a weight of their own, in classes of CLASS_WORDS by frequency; the rest belong to one of ENDINGS classes.
CLASSES, CLASS_WORDS, ENDINGS = 48, 64, 32
WORDS = CLASSES * CLASS_WORDS
#: Sizes of the input vectors and of the state.
INPUT, STATE = 16, 24
#: Steps that errors are carried back, stretches of text read side by side in training, and tokens read before a stretch
#: for the state that it starts from.
STEPS, LANES, LEAD = 24, 128, 96
#: Steps scored together, and states whose outputs are worked out at once.
SPAN, CHUNK = 64, 2048

_SHAPES = {
    "input": (WORDS + ENDINGS, INPUT), "gates": (INPUT, 3 * STATE), "gate_bias": (3 * STATE,), "recurrent": (STATE, 3 * STATE),
    "classes": (STATE, CLASSES + ENDINGS), "class_bias": (CLASSES + ENDINGS,),
    "words": (CLASSES, STATE, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS),
}

#: Turns logits into powers of two, which are quicker to work out.
_TO_POWERS = np.float32(1 / np.log(2))


def initial(word_counts: np.ndarray, ending_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Weights that reproduce the frequencies of the words and endings, whatever came before."""
    random = np.random.default_rng(3)
    weights = {name: (random.standard_normal(shape) * 0.3 / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
               for name, shape in _SHAPES.items()}
    words = np.zeros(WORDS)
    words[:len(word_counts)] = word_counts
    words = words.reshape(CLASSES, CLASS_WORDS) + 0.1
    weights["word_bias"] = np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32)
    classes = np.concatenate([words.sum(axis=1), ending_counts + 0.1])
    weights["class_bias"] = np.log(classes / classes.sum()).astype(np.float32)
    weights["gate_bias"] = np.zeros(3 * STATE, dtype=np.float32)
    weights["classes"] *= 0.1
    weights["words"] *= 0.1
    return weights


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights one after the other, as a copy."""
    return np.concatenate([weights[name].ravel() for name in _SHAPES]).astype(np.float32, copy=False)


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights by name, as views."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


def pack(weights: dict[str, np.ndarray]) -> bytes:
    return _flat(weights).tobytes()


def unpack(packed: bytes) -> dict[str, np.ndarray]:
    return _named(np.frombuffer(packed, dtype=np.float32).copy())


def _apart(columns: np.ndarray) -> np.ndarray:
    """Columns for both gates and the fresh state, each third as an array of its own, which is faster to work on."""
    return np.ascontiguousarray(columns.reshape(len(columns), 3, STATE).transpose(1, 0, 2))


def _class_of(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens < WORDS, tokens // CLASS_WORDS, tokens - WORDS + CLASSES)


def _by_class(tokens: np.ndarray):
    """The words among the tokens, class by class: (class, their places)."""
    places = np.flatnonzero(tokens < WORDS)
    classes = tokens[places] // CLASS_WORDS
    places = places[np.argsort(classes.astype(np.uint16), kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))])
    for c in np.flatnonzero(np.diff(bounds)):
        yield c, places[bounds[c]:bounds[c + 1]]


def _log2_sums(logits: np.ndarray) -> np.ndarray:
    """log2 of each row's sum of powers of two; overwrites the logits, which small weights keep far from overflow."""
    np.exp2(logits, out=logits)
    return np.log2(logits @ np.ones(logits.shape[1], dtype=np.float32))


class _Output:
    """The output layer in powers of two, with room to work in."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.classes, self.class_bias = weights["classes"] * _TO_POWERS, weights["class_bias"] * _TO_POWERS
        self.words, self.word_bias = weights["words"] * _TO_POWERS, weights["word_bias"] * _TO_POWERS
        self.room = np.empty((CHUNK, CLASSES + ENDINGS), dtype=np.float32)

    def log2(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """log2 probability of each token (of its class alone for an ending) in the state before it."""
        out, classes = np.empty(len(tokens), dtype=np.float32), _class_of(tokens)
        for start in range(0, len(tokens), CHUNK):
            part = slice(start, start + CHUNK)
            logits = np.matmul(states[part], self.classes, out=self.room[:len(states[part])])
            logits += self.class_bias
            own = logits[np.arange(len(logits)), classes[part]]
            out[part] = own - _log2_sums(logits)
        for c, at in _by_class(tokens):
            logits = states[at] @ self.words[c]
            logits += self.word_bias[c]
            own = logits[np.arange(len(at)), tokens[at] % CLASS_WORDS]
            out[at] += own - _log2_sums(logits)
        return out


def in_lanes(lengths: np.ndarray, lanes: int) -> list[list[int]]:
    """Deal texts out to lanes of about equal length, the fullest lane first."""
    loads = [(0, lane) for lane in range(lanes)]
    dealt: list[list[int]] = [[] for _ in range(lanes)]
    for text in np.argsort(-lengths, kind="stable").tolist():
        load, lane = heapq.heappop(loads)
        dealt[lane].append(text)
        heapq.heappush(loads, (load + int(lengths[text]), lane))
    return [dealt[lane] for _, lane in sorted(loads, reverse=True) if dealt[lane]]


def _laid_out(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, ...]:
    """Texts side by side: tokens and each token's text by (step, lane), -1 behind a lane's end, and steps per lane."""
    dealt = in_lanes(np.array([len(t) for t in texts]), lanes)
    sizes = np.array([sum(len(texts[i]) for i in lane) for lane in dealt])
    tokens, owners = (np.full((int(sizes.max()), len(dealt)), -1, dtype=np.int32) for _ in range(2))
    for k, lane in enumerate(dealt):
        tokens[:sizes[k], k] = np.concatenate([texts[i] for i in lane])
        owners[:sizes[k], k] = np.repeat(lane, [len(texts[i]) for i in lane])
    return tokens, owners, sizes


def score_texts(weights: dict[str, np.ndarray], texts: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log probability of every whole text, a sequence of tokens that closes with ``end``.

    The state runs on through a text of any length and starts anew with the next one.
    """
    total = np.zeros(len(texts))
    if not texts:
        return total
    longest, size = max(map(len, texts)), sum(map(len, texts))
    tokens, owners, sizes = _laid_out(texts, int(np.clip(2 * size // max(longest, 1), 64, 512)))
    half = np.repeat(np.array([0.5, 1.0], dtype=np.float32), [2 * STATE, STATE])  # a logistic is half a tanh of the half
    given = _apart((weights["input"] @ weights["gates"] + weights["gate_bias"]) * half)
    recurrent = _apart(weights["recurrent"] * half)
    output = _Output(weights)
    state = np.zeros((tokens.shape[1], STATE), dtype=np.float32)
    before = np.full(tokens.shape[1], end, dtype=np.int32)
    for start in range(0, len(tokens), SPAN):
        states, places = [], []
        for step in range(start, min(start + SPAN, len(tokens))):
            active = int(np.searchsorted(-sizes, -step))  # lanes are in order of length
            h, previous = state[:active], before[:active]
            drive, x = np.matmul(h, recurrent), given.take(previous, axis=1)
            gates, fresh = drive[:2], drive[2]
            gates += x[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            fresh *= gates[1]
            fresh += x[2]
            np.tanh(fresh, out=fresh)
            h = h - fresh
            h *= gates[0]
            h += fresh
            states.append(h)
            places.append(active)
            now = tokens[step, :active]
            state, before = h.copy(), now
            state[now == end] = 0
        # A state has read everything before its token, the end of the text before it included.
        seen = np.concatenate([tokens[start + i, :n] for i, n in enumerate(places)])
        owner = np.concatenate([owners[start + i, :n] for i, n in enumerate(places)])
        total += np.bincount(owner, output.log2(np.concatenate(states), seen), minlength=len(texts))
    return total * np.log(2)


def _run(weights: dict[str, np.ndarray], tokens: np.ndarray, before: np.ndarray, state: np.ndarray,
         end: int) -> tuple[np.ndarray, ...]:
    """Run the state over tokens by (step, lane).

    Returns by step the state carried in, the gates, the recurrent part of the fresh state, the fresh state and the state
    that the token is foretold from; and the state behind all of them.
    """
    steps, lanes = tokens.shape
    carried, fresh, states, inner = (np.empty((steps, lanes, STATE), dtype=np.float32) for _ in range(4))
    gates = np.empty((2, steps, lanes, STATE), dtype=np.float32)
    recurrent, bias = _apart(weights["recurrent"]), weights["gate_bias"].reshape(3, 1, STATE)
    x = np.matmul(weights["input"].take(np.vstack([before, tokens[:-1]]).ravel(), axis=0), _apart(weights["gates"]))
    x += bias
    x = x.reshape(3, steps, lanes, STATE)
    goes_on = (tokens != end)[:, :, None].astype(np.float32)
    for step in range(steps):
        carried[step] = state
        drive, both, new, out = np.matmul(state, recurrent), gates[:, step], fresh[step], states[step]
        inner[step] = drive[2]
        np.add(drive[:2], x[:2, step], out=both)
        both *= 0.5  # a logistic is half a tanh of the half
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        np.multiply(both[1], drive[2], out=new)
        new += x[2, step]
        np.tanh(new, out=new)
        np.subtract(state, new, out=out)
        out *= both[0]
        out += new
        state = out * goes_on[step]
    return carried, gates, inner, fresh, states, state


def _errors(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient of the loss by each row's logits, given in powers of two, and the loss; overwrites the logits, which stay
    far from overflow."""
    rows = np.arange(len(logits))
    np.exp2(logits, out=logits)
    logits *= (1 / (logits @ np.ones(logits.shape[1], dtype=np.float32)))[:, None]
    loss = -np.log(logits[rows, targets] + 1e-30).sum()
    logits[rows, targets] -= 1
    return logits, float(loss)


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), dtype=np.float32) @ rows


def _gradients(weights: dict[str, np.ndarray], tokens: np.ndarray, before: np.ndarray, state: np.ndarray,
               end: int) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Gradients over at most STEPS tokens of every lane, the state behind them, and the loss."""
    w, n = weights, tokens.size
    grads = {name: np.zeros_like(value) for name, value in w.items()}
    carried, gates, inner, fresh, states, state = _run(w, tokens, before, state, end)
    flat, states = tokens.ravel(), states.reshape(n, STATE)

    logits = states @ (w["classes"] * _TO_POWERS)
    logits += w["class_bias"] * _TO_POWERS
    error, loss = _errors(logits, _class_of(flat))
    grads["classes"], grads["class_bias"] = states.T @ error, _column_sums(error)
    back = error @ w["classes"].T
    found = list(_by_class(flat))
    if found:  # words in order of their classes, so that each class has a stretch of rows
        places = np.concatenate([at for _, at in found])
        ends = np.cumsum([len(at) for _, at in found])
        stretches = [(c, slice(end - len(at), end)) for (c, at), end in zip(found, ends.tolist(), strict=True)]
        own, logits = states[places], (w["word_bias"] * _TO_POWERS).take(flat[places] // CLASS_WORDS, axis=0)
        scaled = w["words"] * _TO_POWERS
        for c, rows in stretches:
            logits[rows] += own[rows] @ scaled[c]
        error, more = _errors(logits, flat[places] % CLASS_WORDS)
        loss += more
        of_words = np.empty_like(own)
        for c, rows in stretches:
            np.matmul(own[rows].T, error[rows], out=grads["words"][c])
            np.matmul(error[rows], w["words"][c].T, out=of_words[rows])
            grads["word_bias"][c] = _column_sums(error[rows])
        back[places] += of_words
    back = back.reshape(*tokens.shape, STATE)

    # What an error of the state means for the inputs of both gates and of the fresh state, and for the recurrent part.
    keep, reset = gates
    through_keep, to_drive = 1 - keep, np.empty((*tokens.shape, 3, STATE), dtype=np.float32)
    to_fresh = fresh * fresh
    np.subtract(1, to_fresh, out=to_fresh)
    to_fresh *= through_keep
    of_gate = carried - fresh
    of_gate *= keep
    np.multiply(of_gate, through_keep, out=to_drive[:, :, 0])
    np.multiply(to_fresh, inner, out=of_gate)
    of_gate *= reset
    np.multiply(of_gate, 1 - reset, out=to_drive[:, :, 1])
    np.multiply(to_fresh, reset, out=to_drive[:, :, 2])
    goes_on, later = (tokens != end)[:, :, None].astype(np.float32), np.zeros_like(state)
    through, across = np.empty_like(to_drive), np.ascontiguousarray(w["recurrent"].T)
    for step in range(len(tokens) - 1, -1, -1):
        d = back[step]
        d += later * goes_on[step]
        np.multiply(to_drive[step], d[:, None], out=through[step])
        later = through[step].reshape(-1, 3 * STATE) @ across
        later += d * keep[step]
    grads["recurrent"] = carried.reshape(n, STATE).T @ through.reshape(n, -1)
    through[:, :, 2] = back * to_fresh
    errors = through.reshape(n, -1)
    previous = np.vstack([before, tokens[:-1]]).ravel()
    grads["gates"], grads["gate_bias"] = w["input"][previous].T @ errors, _column_sums(errors)
    order = np.argsort(previous.astype(np.uint16), kind="stable")
    firsts = np.flatnonzero(np.diff(previous[order], prepend=-1))
    grads["input"][previous[order[firsts]]] = np.add.reduceat((errors @ w["gates"].T)[order], firsts)
    return {name: g / n for name, g in grads.items()}, state, loss / n


def in_stretches(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, one after the other, in up to LANES stretches of the same length side by side.

    Returns what stands before each stretch (LEAD tokens, ends before the first text) and the stretches, by (step, lane).
    Every token is in a stretch; where the length does not divide, neighbours share one token.
    """
    stream = np.concatenate([np.full(LEAD, end, dtype=np.int32), *texts])
    size = len(stream) - LEAD
    lanes = int(np.clip(size // STEPS, 1, LANES))
    steps = -(-size // lanes)
    starts = np.arange(lanes) * (size - steps) // max(lanes - 1, 1)
    laid = stream[starts + np.arange(LEAD + steps)[:, None]]
    return laid[:LEAD], laid[LEAD:]


def train(weights: dict[str, np.ndarray], texts: list[np.ndarray], end: int, tokens: int,
          rate: float = 0.01) -> tuple[dict[str, np.ndarray], float]:
    """Go on training with all tokens of the texts, each read equally often: once, or where they are few, as often as
    makes about as many updates as ``tokens`` tokens do.

    Returns new weights and the mean loss of a token.
    """
    flat = _flat(weights)
    weights = _named(flat)
    if not texts:
        return weights, 0.0
    lead, laid = in_stretches(texts, end)
    parts = np.array_split(laid, -(-len(laid) // STEPS))
    mean, square, room = np.zeros_like(flat), np.zeros_like(flat), np.empty_like(flat)
    updates, losses = len(parts) * max(1, round(tokens / (STEPS * LANES * len(parts)))), []
    for update in range(1, updates + 1):
        part = parts[(update - 1) % len(parts)]
        if part is parts[0]:
            before, state = lead[-1], np.zeros((laid.shape[1], STATE), dtype=np.float32)
            state = _run(weights, lead[1:], lead[0], state, end)[-1]
        grads, state, loss = _gradients(weights, part, before, state, end)
        losses.append(loss)
        before = part[-1]
        pace = rate * min(1.0, 2 * (1 - update / (updates + 1)))
        g = _flat(grads)
        np.subtract(g, mean, out=room)
        room *= 0.1
        mean += room
        g *= g
        g -= square
        g *= 0.01
        square += g
        np.divide(square, 1 - 0.99**update, out=room)
        np.sqrt(room, out=room)
        room += 1e-6
        np.multiply(mean, pace / (1 - 0.9**update), out=g)
        g /= room
        flat -= g
    return weights, float(np.mean(losses[len(losses) // 2:]))
