"""Table sinks: TSV files, bundles and versioned folders that retain previous versions."""
