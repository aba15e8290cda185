"""Generate insights and answers from context rows with a language model, and audit the output."""
