from grantbook.cli import main

main()
