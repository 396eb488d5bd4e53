"""Forward and backward passes of a recurrent network over one batch of examples.

A layer's weights are ``(W, U, b, d)``: input kernel, recurrent kernel and their biases, empty
where unused. Activations are laid out as (step, unit, example), so each gate is a contiguous block.
Recurrent layers compute one step at a time and in place, which keeps their arrays in the CPU
cache. The backward pass overwrites the saved forward activations, so it can run only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_GATE_COUNTS = {"lstm": 4, "gru": 3, "relu": 1, "linear": 1}
RECURRENT_KINDS = ("lstm", "gru")
LAYER_KINDS = tuple(_GATE_COUNTS)
# Cache line size in bytes, and the multiplication count up to which BLAS does not copy operands.
_CACHE_LINE, _SMALL_PRODUCT = 64, 1_000_000


class Layer(NamedTuple):
    """The shape of one layer. Its weights are stored separately, in the network's flat array."""

    kind: str
    inputs: int
    units: int

    @property
    def shapes(self) -> list[tuple[int, int]]:
        width = _GATE_COUNTS[self.kind] * self.units
        state_size = self.units if self.kind in RECURRENT_KINDS else 0
        recurrent_bias_size = width if self.kind == "gru" else 0
        return [
            (self.inputs, width),
            (state_size, width),
            (width, 1),
            (recurrent_bias_size, 1),
        ]


def unpack_weights(
    layers: Sequence[Layer], weights: np.ndarray
) -> list[list[np.ndarray]]:
    """Return each layer's four weight arrays as views into the flat ``weights``."""
    unpacked, end = [], 0
    for layer in layers:
        unpacked.append([])
        for rows, columns in layer.shapes:
            start, end = end, end + rows * columns
            unpacked[-1].append(weights[start:end].reshape(rows, columns))
    return unpacked


def initial_weights(
    layers: Sequence[Layer], seed: int, output_bias: float = 0.0
) -> np.ndarray:
    """Initialize Glorot-uniform kernels, orthogonal recurrent kernels and unit forget biases."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        sum(rows * columns for layer in layers for rows, columns in layer.shapes)
    )
    for layer, (kernel, recurrent, bias, _) in zip(
        layers, unpack_weights(layers, weights)
    ):
        kernel[:] = rng.uniform(-1, 1, kernel.shape) * np.sqrt(6 / sum(kernel.shape))
        if recurrent.size:
            recurrent[:] = np.linalg.qr(rng.normal(size=recurrent.shape[::-1]))[0].T
        if layer.kind == "lstm":
            bias[layer.units : 2 * layer.units] = 1
        elif layer.kind == "linear":
            bias[:] = output_bias
    return weights


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that no SIMD access spans two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _blocked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` into ``out``, in four row blocks when that is faster."""
    rows, columns = out.shape
    if left.size * columns <= _SMALL_PRODUCT or rows % 4 or columns % 16:
        return np.matmul(left, right, out=out)
    np.matmul(left.reshape(4, rows // 4, -1), right, out=out.reshape(4, -1, columns))
    return out


def _halve_sigmoid_weights(
    arrays: Sequence[np.ndarray], units: int
) -> list[np.ndarray]:
    """Halve the weights of the sigmoid gates (all but the third). Expects one row per output."""
    factors = np.full((len(arrays[0]), 1), 0.5, arrays[0].dtype)
    factors[2 * units : 3 * units] = 1
    return [array * factors for array in arrays]


def _tanh_to_sigmoid(values: np.ndarray) -> None:
    """Convert ``tanh(x / 2)`` to ``sigmoid(x)`` in place. Using tanh avoids overflow."""
    values += 1
    values *= 0.5


def _tanh_derivative(outputs: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.subtract(1, np.multiply(outputs, outputs, out=out), out=out)


def _kernel_gradient(activations: np.ndarray, grads: np.ndarray) -> np.ndarray:
    """Return the gradient with respect to a kernel, summed over all steps and examples."""
    return (activations @ grads.swapaxes(1, 2)).sum(axis=0)


def _lstm(x, kernel, recurrent, bias, _):
    """Run an LSTM layer. The gate order is input, forget, candidate, output."""
    steps = len(x)
    units = len(recurrent)
    batch_size = x.shape[2]
    w_input, w_hidden, bias = _halve_sigmoid_weights(
        [kernel.T, recurrent.T, bias], units
    )
    gates = _aligned_empty((steps, 4 * units, batch_size), x.dtype)
    biases, scratch = _aligned_empty((2, 4 * units, batch_size), x.dtype)
    biases[:] = bias
    gate_blocks = gates.reshape(steps, 4, units, batch_size)
    scratch_blocks = scratch.reshape(4, units, batch_size)
    cells, tanh_cells, hidden = _aligned_empty(
        (3, steps + 1, units, batch_size), x.dtype
    )
    cells[0] = 0
    for step, (input_gate, forget_gate, candidate, output_gate) in enumerate(
        gate_blocks
    ):
        step_gates = _blocked_matmul(w_input, x[step], gates[step])
        step_gates += biases
        if step:
            step_gates += _blocked_matmul(w_hidden, hidden[step], scratch)
        np.tanh(step_gates, out=step_gates)
        _tanh_to_sigmoid(step_gates[: 2 * units])
        _tanh_to_sigmoid(output_gate)
        cell = np.multiply(forget_gate, cells[step], out=cells[step + 1])
        cell += np.multiply(input_gate, candidate, out=scratch_blocks[0])
        np.multiply(
            output_gate, np.tanh(cell, out=tanh_cells[step + 1]), out=hidden[step + 1]
        )

    def backward(grad_output):
        grad_hidden, grad_carry, grad_cell = _aligned_empty(
            (3, units, batch_size), x.dtype
        )
        grad_hidden[:], grad_carry[:] = grad_output[-1], 0
        d_input_gate, d_forget_gate, d_candidate, d_output_gate = scratch_blocks
        for step in reversed(range(steps)):
            input_gate, forget_gate, candidate, output_gate = block = gate_blocks[step]
            np.multiply(
                np.subtract(1, block, out=scratch_blocks), block, out=scratch_blocks
            )
            d_input_gate *= candidate
            d_forget_gate *= cells[step]
            d_output_gate *= tanh_cells[step + 1]
            np.multiply(
                _tanh_derivative(candidate, d_candidate), input_gate, out=d_candidate
            )
            _tanh_derivative(tanh_cells[step + 1], grad_cell)
            grad_cell *= output_gate
            grad_cell *= grad_hidden
            grad_cell += grad_carry
            np.multiply(grad_cell, forget_gate, out=grad_carry)
            np.multiply(scratch_blocks[:3], grad_cell, out=block[:3])
            np.multiply(d_output_gate, grad_hidden, out=output_gate)
            if step:
                _blocked_matmul(recurrent, gates[step], grad_hidden)
                grad_hidden += grad_output[step - 1]
        return gates, _kernel_gradient(hidden[1:-1], gates[1:]), 0

    return hidden[1:], backward


def _gru(x, kernel, recurrent, bias, recurrent_bias):
    """Run a GRU layer. The gate order is update, reset, candidate; reset applies after ``U``."""
    steps = len(x)
    units = len(recurrent)
    batch_size = x.shape[2]
    w_input, w_hidden, *scaled_biases = _halve_sigmoid_weights(
        [kernel.T, recurrent.T, bias, recurrent_bias], units
    )
    gates, hidden_proj = _aligned_empty((2, steps, 3 * units, batch_size), x.dtype)
    biases, recurrent_biases = _aligned_empty((2, 3 * units, batch_size), x.dtype)
    biases[:], recurrent_biases[:] = scaled_biases
    gate_blocks, proj_blocks = (
        array.reshape(steps, 3, units, batch_size) for array in (gates, hidden_proj)
    )
    hidden = _aligned_empty((steps + 1, units, batch_size), x.dtype)
    hidden[0], hidden_proj[0] = 0, recurrent_biases
    for step, (update_gate, reset_gate, candidate) in enumerate(gate_blocks):
        step_gates = _blocked_matmul(w_input, x[step], gates[step])
        step_proj = hidden_proj[step]
        step_gates += biases
        if step:
            _blocked_matmul(w_hidden, hidden[step], step_proj)
            step_proj += recurrent_biases
        sigmoid_gates = step_gates[: 2 * units]
        sigmoid_gates += step_proj[: 2 * units]
        _tanh_to_sigmoid(np.tanh(sigmoid_gates, out=sigmoid_gates))
        candidate += np.multiply(
            reset_gate, step_proj[2 * units :], out=hidden[step + 1]
        )
        state = np.subtract(
            hidden[step], np.tanh(candidate, out=candidate), out=hidden[step + 1]
        )
        state *= update_gate
        state += candidate

    def backward(grad_output):
        grad_hidden, complement, d_candidate, d_candidate_proj = _aligned_empty(
            (4, units, batch_size), x.dtype
        )
        grad_hidden[:] = grad_output[-1]
        for step in reversed(range(steps)):
            update_gate, reset_gate, candidate = gate_blocks[step]
            d_update_gate, d_reset_gate, candidate_proj = step_grads = proj_blocks[step]
            _tanh_derivative(candidate, d_candidate)
            d_candidate *= np.subtract(1, update_gate, out=complement)
            np.subtract(hidden[step + 1], candidate, out=d_update_gate)
            d_update_gate *= complement
            np.multiply(d_candidate, reset_gate, out=d_candidate_proj)
            np.multiply(d_candidate_proj, candidate_proj, out=d_reset_gate)
            d_reset_gate *= np.subtract(1, reset_gate, out=complement)
            step_grads[:2] *= grad_hidden
            np.multiply(d_candidate_proj, grad_hidden, out=candidate_proj)
            np.multiply(d_candidate, grad_hidden, out=candidate)
            if step:
                update_gate *= grad_hidden
                _blocked_matmul(recurrent, hidden_proj[step], grad_hidden)
                grad_hidden += update_gate
                grad_hidden += grad_output[step - 1]
        grad_recurrent = _kernel_gradient(hidden[1:-1], hidden_proj[1:])
        grad_recurrent_bias = hidden_proj.sum(0).sum(1, keepdims=True)
        proj_blocks[:, 2] = gate_blocks[:, 2]
        return hidden_proj, grad_recurrent, grad_recurrent_bias

    return hidden[1:], backward


def _linear(x, kernel, _, bias, __):
    return kernel.T @ x + bias, lambda grad_output: (grad_output, 0, 0)


def _relu(x, kernel, _, bias, __):
    output = np.maximum(kernel.T @ x + bias, 0)
    return output, lambda grad_output: (grad_output * (output > 0), 0, 0)


# Each returns its output and a backward function that maps the output gradient to the gradients
# of ``xW + b``, ``U`` and ``d``.
_LAYER_FUNCTIONS = {"lstm": _lstm, "gru": _gru, "relu": _relu, "linear": _linear}


def _forward(layers, weights, inputs, dropout=0.0, rng=None):
    """Run the forward pass, returning the outputs and a per-layer tape for backpropagation."""
    x = np.ascontiguousarray(inputs.T, weights.dtype).reshape(
        -1, layers[0].inputs, len(inputs)
    )
    tape = []
    for layer, layer_weights in zip(layers, unpack_weights(layers, weights)):
        is_recurrent = layer.kind in RECURRENT_KINDS
        steps = len(x)
        x = x if is_recurrent else x[-1:]
        output, backward = _LAYER_FUNCTIONS[layer.kind](x, *layer_weights)
        mask = 1
        if is_recurrent and dropout:
            mask = (rng.random(output.shape, np.float32) >= dropout).astype(x.dtype)
            mask *= x.dtype.type(1) / (1 - dropout)
        tape.append((x, steps, layer_weights[0], backward, mask))
        x = np.multiply(output, mask, out=_aligned_empty(output.shape, output.dtype))
    return x[-1, 0], tape


def predict(
    layers: Sequence[Layer], weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Predict one value per flattened input sequence, computed in the precision of ``weights``."""
    batches = (inputs[start : start + 128] for start in range(0, len(inputs), 128))
    return np.concatenate(
        [np.empty(0), *(_forward(layers, weights, x)[0] for x in batches)]
    )


def gradient(
    layers: Sequence[Layer],
    weights: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> tuple[float, np.ndarray]:
    """Return a batch's sum of squared errors and the MSE gradient with respect to the weights."""
    outputs, tape = _forward(layers, weights, inputs, dropout, rng)
    errors = outputs - targets
    grads = np.empty_like(weights)
    grad_output = (errors * (2 / len(errors)))[None, None]
    for layer_index, layer_grads in reversed(
        list(enumerate(unpack_weights(layers, grads)))
    ):
        x, steps, kernel, backward, mask = tape[layer_index]
        grad_output *= mask
        grad_preact, layer_grads[1][:], layer_grads[3][:] = backward(grad_output)
        layer_grads[0][:], layer_grads[2][:] = _kernel_gradient(
            x, grad_preact
        ), grad_preact.sum(0).sum(1, keepdims=True)
        if layer_index:
            grad_output = np.zeros((steps, *x.shape[1:]), x.dtype)
            for step_grad, out in zip(grad_preact, grad_output[-len(x) :]):
                _blocked_matmul(kernel, step_grad, out)
    return float(errors @ errors), grads
