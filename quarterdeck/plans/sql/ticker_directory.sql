{ticker_directory}
