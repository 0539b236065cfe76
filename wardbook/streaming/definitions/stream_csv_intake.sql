FROM ${_file_turns}
