"""Exact reports over Silver and Gold. `sales` is always Silver, with the batch date in `data`."""
