"""Receipt status codes and their names, as the chain's clients for protocol v2 and v3 report them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protocol v2 transaction status code -> name, in code order (0 is success; the client lists the rest).
V2_STATUS_NAMES = {
    0: "Success",
    1: "Unknown",
    2: "Bad RLP",
    3: "Invalid format",
    4: "The contract to deploy is too long(or input data is too long)",
    5: "Invalid signature",
    6: "Invalid nonce",
    7: "Not enough cash",
    8: "Input data is too long",
    9: "Block gas limit reached",
    10: "Bad instruction",
    11: "Bad jump destination",
    12: "Out-of-gas during EVM execution",
    13: "Out of stack",
    14: "Stack underflow",
    15: "Nonce check fail",
    16: "Block limit check fail",
    17: "Filter check fail",
    18: "No deploy permission",
    19: "No call permission",
    20: "No tx permission",
    21: "Precompiled error",
    22: "Revert instruction",
    23: "Invalid zero signature format",
    24: "Address already used",
    25: "Permission denied",
    26: "Call address error",
    27: "Gas overflow",
    28: "Transaction pool is full",
    29: "Transaction refused",
    30: "The contract has been frozen",
    31: "The account has been frozen",
    10000: "Transaction already known",
    10001: "Transaction already in chain",
    10002: "Invalid chain id",
    10003: "Invalid group id",
    10004: "The request doesn't belong to the grou",
    10005: "Malformed transaction",
    10006: "Exceeded the group transaction pool capacity limit",
}


# Protocol v3 transaction status code -> name, in code order; v3 gives many codes another meaning than v2.
V3_STATUS_NAMES = {
    0: "OK",
    1: "Unknown",
    2: "OutOfGasLimit",
    7: "NotEnoughCash",
    10: "BadInstruction",
    11: "BadJumpDestination",
    12: "OutOfGas",
    13: "OutOfStack",
    14: "StackUnderflow",
    15: "PrecompiledError",
    16: "RevertInstruction",
    17: "ContractAddressAlreadyUsed",
    18: "PermissionDenied",
    19: "CallAddressError",
    20: "GasOverflow",
    21: "ContractFrozen",
    22: "AccountFrozen",
    23: "AccountAbolished",
    24: "ContractAbolished",
    32: "WASMValidationFailure",
    33: "WASMArgumentOutOfRange",
    34: "WASMUnreachableInstruction",
    35: "WASMTrap",
    10000: "NonceCheckFail",
    10001: "BlockLimitCheckFail",
    10002: "TxPoolIsFull",
    10003: "Malform",
    10004: "AlreadyInTxPool",
    10005: "TxAlreadyInChain",
    10006: "InvalidChainId",
    10007: "InvalidGroupId",
    10008: "InvalidSignature",
    10009: "RequestNotBelongToTheGroup",
    10010: "TransactionPoolTimeout",
}


def _name_of(code: str | Column, names: dict[int, str]) -> Column:
    pairs = []
    for k, v in names.items():
        pairs += [F.lit(k).cast("long"), F.lit(v)]
    code = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.create_map(*pairs), code.cast("long"))


def v2_status_name(code: str | Column) -> Column:
    """Name of a v2 status code as a literal map lookup (no join); unknown codes give NULL."""
    return _name_of(code, V2_STATUS_NAMES)


def v3_status_name(code: str | Column) -> Column:
    """Name of a v3 status code; unknown codes give 'Unknown error code'."""
    return F.coalesce(_name_of(code, V3_STATUS_NAMES), F.lit("Unknown error code"))
