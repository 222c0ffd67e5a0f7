"""Portfolio health: size, status mix, size bands, value by status and the executive view."""
