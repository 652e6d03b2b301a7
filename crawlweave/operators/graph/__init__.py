"""Link graph operators: alias resolution, ranking and structural analysis."""
