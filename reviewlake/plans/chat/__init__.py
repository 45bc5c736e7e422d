"""Buyer chat log processing: conversation memory, tool results, and answering open chats."""
