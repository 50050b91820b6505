"""Load jobs that stage and validate delivered files and write them to warehouse tables."""
