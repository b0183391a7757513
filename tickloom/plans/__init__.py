"""Batch steps that read and write warehouse tables, and the flow that orchestrates them."""
