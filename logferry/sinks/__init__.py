"""Sinks: where packed events go. A table, a user's sender, or a broker topic."""

from logferry.sinks.broker import BrokerSink, broker_writer_options, to_broker_records, write_to_broker
from logferry.sinks.deliver import deliver
from logferry.sinks.sender import FileBatchSender, SenderSink, TransientSendError, deliver_with_sender, file_sink

__all__ = [
    "BrokerSink",
    "FileBatchSender",
    "SenderSink",
    "TransientSendError",
    "broker_writer_options",
    "deliver",
    "deliver_with_sender",
    "file_sink",
    "to_broker_records",
    "write_to_broker",
]
