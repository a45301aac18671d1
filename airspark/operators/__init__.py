"""DataFrame -> DataFrame operators over the history table, landed files, ledger and chats."""
