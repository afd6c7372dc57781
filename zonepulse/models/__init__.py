"""Models trained on historical runs. Each provides ``fit``, ``predict`` and a backtest on the latest runs."""
