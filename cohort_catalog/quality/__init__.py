"""Data quality checks for a catalogue: the declared validation rules and issues they do not catch."""
