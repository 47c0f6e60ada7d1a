"""Jobs: each reads the input tables of a dataset folder, runs operators and
returns a DataFrame; the refresh jobs also write the layer tables."""
