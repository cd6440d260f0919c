"""DataFrame -> DataFrame operators. Each works on batch and streaming frames
alike unless its docstring says otherwise."""
